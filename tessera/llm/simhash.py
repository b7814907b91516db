"""Near duplicates by SimHash fingerprints within a few bits of each other.

Two 64-bit fingerprints that differ in at most `d` bits share at least `8 - d`
of their eight bytes in place.  An inverted index on positional bytes brings
such pairs together: it posts each distinct fingerprint under sets of four
bytes chosen so that any `8 - d` shared bytes contain one of the sets.  Within
a posting list the shared bytes of a pair are tallied, pairs below the minimum
drop out, and the bit distance of the rest is verified.

A crowded list is posted again under sets of its remaining half-bytes.  Such a
list fixes 48 of the 64 bits, so it holds at most 65,536 fingerprints however
many documents there are.  Lists report links that hold their groups together,
not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.operators.components import connected_components
from tessera.session import staged

#: Fingerprints in a posting list above which it is posted again in finer lists.
CROWDED = 2_000
LANES = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of some 64-bit hashes (0 for none)."""
    n = len(hashes)
    padded = np.zeros(-(-max(n, 1) // 255) * 255, np.uint64)
    padded[:n] = hashes
    out = 0
    for bit in range(8):  # eight counters of eight bits side by side hold 255 hashes
        lanes = ((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n).tolist():
            out |= 1 << (8 * byte + bit)
    return out


def fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: only A-Z are lowered and only ASCII white space splits
    if len(words) < shingle:
        grams = [b" ".join(words)] if words else []
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    return majority(np.fromiter((digest(g, 42) for g in grams), np.uint64))


def simhash(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles as a bigint; texts without words (and NULL) have 0."""

    @pandas_udf("bigint")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return bits(text)


def covering(shared: int, size: int = 4) -> list[tuple[int, ...]]:
    """Sets of `size` of eight positions such that any `shared` positions contain one (greedy choice)."""
    size = min(size, shared)
    wanted, sets = set(combinations(range(8), shared)), list(combinations(range(8), size))
    chosen = []
    while wanted:
        best = max(sets, key=lambda s: sum(set(s) <= set(w) for w in wanted))
        chosen.append(best)
        wanted = {w for w in wanted if not set(best) <= set(w)}
    return chosen


def linked(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """`(fingerprint, root)` links that connect the distinct fingerprints of one posting list."""
    out = []
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = np.array([root])
        while len(frontier) and len(rest):
            step = max(1, 1_000_000 // len(rest))
            near = np.zeros(len(rest), bool)
            for i in range(0, len(frontier), step):
                open_ = np.flatnonzero(~near)
                differing = frontier[i : i + step, None] ^ rest[open_]
                shared = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2)
                close = (shared >= 8 - distance) & (np.bitwise_count(differing.view(np.uint64)) <= distance)
                near[open_] = close.any(axis=0)
            frontier, rest = rest[near], rest[~near]
            out += [(int(f), int(root)) for f in frontier]
    return out


def link_lists(distance: int):
    """Walk posting lists sorted by key; a list may span Arrow batches."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts = None, []

        def close() -> list[tuple[int, int]]:
            prints = np.unique(np.concatenate(parts)) if parts else []
            return linked(prints, distance) if len(prints) > 1 else []

        for batch in batches:
            keys, prints, out = batch["key"].to_numpy(), batch["print"].to_numpy(), []
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] != key:
                    out += close()
                    key, parts = keys[a], []
                parts.append(prints[a:b])
            yield pd.DataFrame(out, columns=["src", "dst"], dtype="int64")
        yield pd.DataFrame(close(), columns=["src", "dst"], dtype="int64")

    return links


def masks(sets: list[tuple[int, ...]], places: list[int], width: int) -> list[int]:
    """For each set of positions, the bits of those blocks as a signed 64-bit mask."""
    block = (1 << width) - 1
    values = [sum(block << places[p] for p in s) for s in sets]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def close_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links `(src, dst)` that join all fingerprints within `distance` bits, directly or through others.

    `prints` has one column `print` of distinct fingerprints.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distance must be 0 to 4")
    sets = covering(8 - distance)
    whole = masks(sets, list(range(0, 64, 8)), 8)
    postings = prints.select(
        "print", F.posexplode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(whole)])).alias("nth", "key")
    )
    crowded = staged(postings.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded")), "simhash")
    finer = []
    for chosen, mask in zip(sets, whole):
        open_bits = [8 * byte + half for byte in range(8) if byte not in chosen for half in (0, 4)]
        finer.append([mask | m for m in masks(sets, open_bits, 4)] if len(open_bits) == 8 else [-1])
    sub_masks = F.array(*[F.array(*[F.lit(m) for m in ms]) for ms in finer])
    tagged = postings.join(crowded, "key", "left")
    again = tagged.where("crowded").select(
        "print", F.col("key").alias("list"), F.explode(F.element_at(sub_masks, F.col("nth") + 1)).alias("mask")
    ).select("print", F.xxhash64("list", "mask", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
    lists = tagged.where("crowded IS NULL").select("print", "key").unionByName(again)
    return lists.repartition("key").sortWithinPartitions("key").mapInPandas(link_lists(distance), "src long, dst long")


def near_duplicate_groups(
    df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row `(id, fingerprint, component_id)` for every row of `df`; `fingerprint` is 16 hex digits.

    Rows whose fingerprints differ in at most `distance` bits are linked, and
    `component_id` is the smallest `id` that links lead to.  Texts without
    words, NULL included, share fingerprint zero and are linked like others.
    A NULL `id` counts as smallest only where its component has no other.
    Repeated rows give repeated results; other columns of `df` play no part.
    """
    marked = staged(df.select(df[id].alias("id"), simhash(df[text], shingle).alias("print")), "simhash")
    firsts = staged(marked.groupBy("print").agg(F.min("id").alias("first")), "simhash")
    groups = connected_components(close_fingerprints(firsts.select("print"), distance))
    members = firsts.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = staged(members.groupBy("component").agg(F.min("first").alias("component_id")), "simhash")
    classes = staged(members.join(smallest, "component").select("print", "component_id"), "simhash")
    return marked.join(classes, "print").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_each(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `df` without near duplicates: of each group the document with the smallest `id` stays.

    Rows that share an `id` are one document, and rows without an `id` stay.
    """
    groups = near_duplicate_groups(df, id, text, shingle, distance)
    later = staged(groups.where(F.col(id) != F.col("component_id")).select(id).distinct(), "simhash")
    return df.join(later, id, "left_anti")
