"""Remove passages that a corpus holds more than once, whatever document they stand in.

A passage counts as repeated if it is covered by strings of `length` bytes
that also start elsewhere.  Such strings are found by hash: windows of
`length` bytes are sorted by hashes of their bytes, ties by position.  Equal
windows then stand side by side, the row before is an earlier copy and the row
after a later one.

This is no suffix order: rows do not follow the text, neighbours have no
common prefix unless they are equal, and longest previous factors are not
known.  They are not needed, because a longer repeated passage is covered by
windows that overlap.

A row for every position of a corpus, in either order, would take many times
its size, so windows are compared in two steps, both of which lose no match:

1. Each window of `length` bytes has an anchor, the 64-byte string in it with
   the smallest hash.  Neighbouring windows share anchors, about one for 69
   bytes.  The runs of windows that share one are sorted by hashes of the anchor
   and of all the bytes they cover, and runs that are alike as a whole repeat as a whole.
2. Only where an anchor occurs in runs that differ, one run of each kind is
   taken apart and its single windows are sorted.

Strings are compared by 64-bit hashes of their bytes, in step 2 among windows
with equal anchors.  Rows are dealt out by ranges of the full sort key, so a
passage that a third of all documents share spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.rows import packed, unpacked
from tessera.session import staged

ANCHOR = 64
#: Positions within a block take the low bits of a sort value.
BLOCK_BITS = 20
BLOCK = 1 << BLOCK_BITS


class StringHashes:
    """Hashes of any substring of a block of bytes, from one running sum."""

    def __init__(self, length: int):
        base = 0x9E3779B97F4A7C15
        self.powers, self.inverse = (
            np.multiply.accumulate(np.array([1] + [factor] * (BLOCK + length), np.uint64)) for factor in (base, pow(base, -1, 1 << 64))
        )
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.inverse[: len(self.sums)][start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchor_runs(data: np.ndarray, length: int, hashes: StringHashes) -> tuple[np.ndarray, ...]:
    """`(anchor, content, start, windows)` of each run of windows that share an anchor, in a block of bytes."""
    hashes.read(data)
    n = len(data)
    grams = hashes.of(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    low = np.uint64(BLOCK_BITS)
    least = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:  # least value of each window; the leftmost on ties
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least & np.uint64(BLOCK - 1)).astype(np.int64)[: BLOCK - length]  # later ones are in the next block too
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    windows = np.diff(np.concatenate([start, [len(at)]]))
    where = at[start]
    content = hashes.of(start, start + windows - 1 + length)
    content ^= ((where - start) * 65_537 + windows).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    return grams[where].view(np.int64), content.view(np.int64), start, windows


def blocks(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of the blocks of a text; each ends with the windows that start in it."""
    data = np.frombuffer(text.encode(), np.uint8)
    for offset in range(0, max(len(data) - length + 1, 0), BLOCK - length):
        yield offset, data[offset : offset + BLOCK - 1]


def flushed(rows: Iterator[tuple], columns: list[str], size: int = 200_000) -> Iterator[pd.DataFrame]:
    """Join tuples of equally long arrays into frames of at least `size` rows."""
    parts, n = [], 0
    for row in rows:
        parts.append(row)
        n += len(row[-1])
        if n >= size:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))
            parts, n = [], 0
    if parts:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))


def list_runs(length: int) -> Callable:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = StringHashes(length)

        def found() -> Iterator[tuple]:
            for batch in batches:
                for number, key, text in zip(batch["place"], batch["key"], batch["text"]):
                    for offset, data in blocks(text, length):
                        anchor, content, start, windows = anchor_runs(data, length, hashes)
                        n = len(windows)
                        yield anchor, content, np.full(n, number), np.full(n, key), start + offset, windows

        yield from flushed(found(), ["anchor", "content", "place", "key", "start", "windows"])

    return runs


RUNS = "anchor long, content long, place long, key long, start long, windows long"


def compare_runs(keep_first: bool) -> Callable:
    """Walk the sorted runs and tell which repeat as a whole and which must be taken apart.

    The first run of a kind stands for all of its kind where kinds with the
    same anchor are compared.  What lies at the edge of a task is always taken
    apart, because its neighbours may be in the next task.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "place", "key", "start", "windows"]
        held = last = None  # the open kind: its first run, how many it has, whether it must be taken apart
        for batch in batches:
            if last is not None:
                batch = pd.concat([last, batch], ignore_index=True)
            a, c, k, s = (batch[x].to_numpy() for x in ("anchor", "content", "key", "start"))
            same_anchor = np.concatenate([[False], a[1:] == a[:-1]])
            same_kind = same_anchor & np.concatenate([[False], c[1:] == c[:-1]])
            repeated_row = same_kind & np.concatenate([[False], (k[1:] == k[:-1]) & (s[1:] == s[:-1])])
            begins = ~same_kind
            begins[0] = last is None
            fresh = ~repeated_row
            fresh[0] = last is None
            out = batch.loc[fresh & ~begins, columns].assign(repeated=True, apart=False)
            starts = np.flatnonzero(begins)
            sizes = np.add.reduceat(fresh.astype(np.int64), starts) if len(starts) else starts
            before = int(fresh[: starts[0]].sum() if len(starts) else fresh.sum())
            firsts = batch.loc[starts, columns].assign(size=sizes, apart=same_anchor[starts])
            if held is not None:
                held["size"] += before
                firsts = pd.concat([held, firsts], ignore_index=True)
            elif len(firsts):
                firsts.iloc[0, firsts.columns.get_loc("apart")] = True
            done = firsts.iloc[:-1].copy()
            done["apart"] = done["apart"].to_numpy() | same_anchor[starts[len(starts) - len(done) :]]
            done["repeated"] = (done["size"] > 1) & (not keep_first)
            yield pd.concat([out, done.loc[done["apart"] | done["repeated"], [*columns, "repeated", "apart"]]])
            held, last = firsts.iloc[-1:].copy(), batch.iloc[-1:]
        if held is not None:
            yield held.assign(repeated=(held["size"] > 1) & (not keep_first), apart=True)[[*columns, "repeated", "apart"]]

    return compared


def list_windows(length: int) -> Callable:
    """The single windows of the runs to take apart, with the hash of their bytes."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = StringHashes(length)

        def found() -> Iterator[tuple]:
            for batch in batches:
                for place, key, text, runs in zip(batch["place"], batch["key"], batch["text"], batch["runs"]):
                    data = np.frombuffer(text.encode(), np.uint8)
                    runs = np.array([(r["start"], r["windows"], r["anchor"]) for r in runs], np.int64)
                    runs = runs[np.argsort(runs[:, 0])]
                    for block in np.unique(runs[:, 0] // (BLOCK - length)):
                        offset = block * (BLOCK - length)
                        start, n, anchor = runs[runs[:, 0] // (BLOCK - length) == block].T
                        hashes.read(data[offset : offset + BLOCK])
                        at = np.repeat(start - offset - np.cumsum(n) + n, n) + np.arange(n.sum())
                        name = hashes.of(at, at + length).view(np.int64)
                        yield np.repeat(anchor, n), name, np.full(len(at), place), np.full(len(at), key), at + offset

        yield from flushed(found(), ["anchor", "content", "place", "key", "start"])

    return windows


def compare_windows(keep_first: bool) -> Callable:
    """Walk the sorted windows: a window is repeated if the row before (or after) has the same hashes.

    The first and last window of a task are passed on as `edge`, to be
    compared with those of the neighbouring tasks.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch.assign(repeated=False, edge=False)
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            k, s = rows["key"].to_numpy(), rows["start"].to_numpy()
            rows = rows[np.concatenate([[True], (k[1:] != k[:-1]) | (s[1:] != s[:-1])])].reset_index(drop=True)
            a, c = rows["anchor"].to_numpy(), rows["content"].to_numpy()
            alike = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
            repeated = rows["repeated"].to_numpy(bool, copy=True)
            repeated[1:] |= alike
            if not keep_first:
                repeated[:-1] |= alike
            rows["repeated"] = repeated
            if held is None:
                rows.loc[0, "edge"] = True
            held = rows.iloc[-1:]
            done = rows.iloc[:-1]
            yield done[done["repeated"] | done["edge"]]
        if held is not None:
            yield held.assign(edge=True)

    return compared


def sorted_ranges(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def repeated_windows(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """`(key, first, last)`: ranges of starts of repeated windows, for `documents` of `(place, key, text)`."""
    order = ("anchor", "content", "place", "key", "start")
    runs = staged(documents.mapInPandas(list_runs(length), RUNS), "repeats")
    kinds = staged(
        sorted_ranges(runs, *order).mapInPandas(
            compare_runs(keep_first), "anchor long, place long, key long, start long, windows long, repeated boolean, apart boolean"
        ),
        "repeats",
    )
    apart = kinds.where("apart").groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    singles = staged(
        documents.join(apart, "key")
        .select("place", "key", "text", "runs")
        .mapInPandas(list_windows(length), "anchor long, content long, place long, key long, start long"),
        "repeats",
    )
    compared = staged(
        sorted_ranges(singles, *order).mapInPandas(
            compare_windows(keep_first),
            "anchor long, content long, place long, key long, start long, repeated boolean, edge boolean",
        ),
        "repeats",
    )
    along = Window.orderBy(*order)  # two rows of each task
    alike = lambda other: (other("anchor").over(along) == F.col("anchor")) & (other("content").over(along) == F.col("content"))
    other_copy = F.coalesce(alike(F.lag), F.lit(False))
    if not keep_first:
        other_copy = other_copy | F.coalesce(alike(F.lead), F.lit(False))
    edges = compared.where("edge").select("key", "start", other_copy.alias("repeated"))
    single = compared.where("repeated").select("key", "start").unionByName(edges.where("repeated").select("key", "start"))
    return (
        kinds.where("repeated")
        .select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))
        .unionByName(single.select("key", F.col("start").alias("first"), F.col("start").alias("last")))
    )


def cut(text: Column, spans: Column, length: int, as_text: bool) -> Column:
    """Struct `(kept, n_removed, n_spans)`: what lies outside all windows that start in `spans`, as bytes or text."""
    whole = (lambda raw: raw.decode("utf-8", "ignore")) if as_text else bytes

    @pandas_udf(f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    def remaining(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_spans in batches:
            out = []
            for text, spans in zip(texts, all_spans):
                raw = (text or "").encode()
                if spans is None or not len(spans):
                    out.append((whole(raw), 0, 0))
                    continue
                first, last = np.asarray(spans) >> 32, np.asarray(spans) & 0xFFFFFFFF
                change = np.bincount(first, minlength=len(raw) + 1) - np.bincount(last + length, minlength=len(raw) + 1)
                gone = np.cumsum(change[:-1]) > 0
                edges = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((whole(np.frombuffer(raw, np.uint8)[~gone].tobytes()), int(gone.sum()), edges))
            yield pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return remaining(text, spans)


def remove_repeats(
    df: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = True, as_text: bool = False
) -> DataFrame:
    """Add `kept` (the remaining bytes), `n_removed` and `n_spans` (maximal removed runs) to every row.

    With `keep_first`, the first copy of a passage stays: that in the document
    with the smallest `id` (an integer; NULL comes first), at its first place.
    Otherwise every copy goes.  Matches never cross documents, overlaps count,
    and all strings are judged on the input.  A cut may split a character, so
    `kept` is binary; with `as_text` it is a string without split characters.  NULL texts count as empty; texts shorter than `length`
    stay whole.  Rows alike in `id` and `text` are one document and get the
    same result.  Columns of `df` with the three names are replaced.
    """
    if not ANCHOR < length < BLOCK // 2:
        raise ValueError(f"length must be over {ANCHOR} and below {BLOCK // 2}")
    key = F.xxhash64(df[id], df[text])
    documents = df.select(df[id].cast("long").alias("place"), key.alias("key"), df[text].alias("text"))
    long_enough = documents.where(F.octet_length("text") >= length).withColumn("place", F.coalesce("place", F.lit(-(1 << 63))))
    windows = repeated_windows(long_enough, length, keep_first)
    spans = windows.groupBy("key").agg(F.collect_list(F.shiftleft("first", 32).bitwiseOR(F.col("last"))).alias("spans"))
    rows = packed(df, key=key).join(spans, "key", "left")
    found = rows.select("row", cut(F.col(f"row.`{text}`"), F.col("spans"), length, as_text).alias("found"))
    return unpacked(found.select("row", "found.*"), "kept", "n_removed", "n_spans")
