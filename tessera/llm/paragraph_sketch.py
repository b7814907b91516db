"""Fingerprints of documents that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table of paragraph digests: each
digest is counted and XOR-ed into three cells.  Subtracting the cells of two
versions cancels what they share; cells that then hold a single digest give it
up, which frees further cells, until the differing digests are recovered.  A
table too small for that is tried again at twice the size.  A stored table can
always be emptied by itself, so it can be rebuilt at any larger size without
the text.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import sub, xor

import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: A long paragraph is cut after so many words, counted from its start.
WORDS = 16
PART = re.compile(r"(?:\S+\s*){1,%d}|\s+" % WORDS)


def paragraphs(text: str | None) -> list[int]:
    """Digests of the paragraphs of a text; the second of two equal ones has another digest than the first."""
    seen: Counter[str] = Counter()
    out = []
    for line in (text or "").splitlines(keepends=True):
        for part in PART.findall(line):
            out.append(xxhash.xxh64_intdigest(part.encode("utf-8", "replace"), seen[part]))
            seen[part] += 1
    return out


class Table:
    """Cells in three equal thirds; a digest is counted and XOR-ed, with a check sum, into one cell of each."""

    def __init__(self, third: int, cells: tuple[array, array, array] | None = None):
        self.third = third
        self.counts, self.digests, self.checks = cells or (array(t, bytes(3 * third * n)) for t, n in (("i", 4), ("Q", 8), ("I", 4)))

    def places(self, digest: int) -> tuple[int, int, int]:
        low = self.third - 1
        return digest & low, self.third + (digest >> 21 & low), 2 * self.third + (digest >> 42 & low)

    def add(self, digest: int, times: int = 1) -> tuple[int, int, int]:
        """Put a digest in (or take it out); returns its cells."""
        check = digest * 0x9E3779B1 >> 31 & 0xFFFFFFFF
        places = i, j, k = self.places(digest)
        counts, digests, checks = self.counts, self.digests, self.checks
        counts[i] += times
        counts[j] += times
        counts[k] += times
        digests[i] ^= digest
        digests[j] ^= digest
        digests[k] ^= digest
        checks[i] ^= check
        checks[j] ^= check
        checks[k] ^= check
        return places

    def minus(self, other: Table) -> Table:
        return Table(
            self.third,
            (
                array("i", map(sub, self.counts, other.counts)),
                array("Q", map(xor, self.digests, other.digests)),
                array("I", map(xor, self.checks, other.checks)),
            ),
        )

    def peel(self) -> tuple[list[int], list[int]] | None:
        """Empty the table: the digests counted once more and once less, or None if some cells keep several."""
        more, less = [], []
        counts, digests, checks = self.counts, self.digests, self.checks
        todo = [i for i, n in enumerate(counts) if n in (1, -1)]
        while todo:
            i = todo.pop()
            digest, times = digests[i], counts[i]
            if times not in (1, -1) or digest * 0x9E3779B1 >> 31 & 0xFFFFFFFF != checks[i] or i not in self.places(digest):
                continue
            (more if times == 1 else less).append(digest)
            todo += [j for j in self.add(digest, -times) if counts[j] in (1, -1)]
        return None if any(counts) or any(digests) else (more, less)

    def pack(self) -> str:
        return base64.b64encode(b"".join(c.tobytes() for c in (self.counts, self.digests, self.checks))).decode()

    @classmethod
    def unpack(cls, packed: str) -> Table:
        raw = base64.b64decode(packed)
        cells = len(raw) // 16
        return cls(cells // 3, (array("i", raw[: 4 * cells]), array("Q", raw[4 * cells : 12 * cells]), array("I", raw[12 * cells :])))


def filled(digests: list[int], third: int) -> Table:
    out = Table(third)
    for d in digests:
        out.add(d)
    return out


def sketch(text: str | None) -> str:
    """The fingerprint of a text: its smallest table, by doubling, that can be emptied by itself."""
    digests, third = paragraphs(text), 4
    while third * 2 < len(digests):
        third *= 2
    while True:
        cells = filled(digests, third)
        packed = cells.pack()
        if cells.peel() is not None:
            return packed
        third *= 2


def compare(a: str, b: str) -> tuple[float, list[int], list[int]]:
    """Likeness of two fingerprints, and the digests that only `a` and only `b` have."""
    if a == b:
        return 1.0, [], []
    x, y = Table.unpack(a), Table.unpack(b)
    n, m = sum(x.counts) // 3, sum(y.counts) // 3
    third = max(x.third, y.third)
    while True:
        x, y = (t if t.third == third else filled(t.peel()[0], third) for t in (x, y))
        if found := x.minus(y).peel():
            return 2 * (n - len(found[0])) / max(n + m, 1), *found
        third *= 2


def fingerprint(text: Column) -> Column:
    """The paragraph fingerprint of whole texts as text (Base64); NULL counts as empty.

    Equal texts have equal fingerprints.
    """

    @pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t) for t in texts], dtype=object)

    return sketches(text)


def difference(a: Column, b: Column) -> Column:
    """Struct `(likeness, removed, added)` of two fingerprints.

    `likeness` is the share of paragraphs in common, from 0 to 1 (1 for two
    empty texts); `removed` and `added` are the digests that only `a` and only
    `b` have.  It is NULL where a fingerprint is.
    """

    @pandas_udf("likeness double, removed array<long>, added array<long>")
    def compared(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        signed = lambda digests: [d - (d >> 63 << 64) for d in digests]
        rows = []
        for x, y in zip(left, right):
            if x is None or y is None:
                rows.append((None, None, None))
            else:
                likeness, only_x, only_y = compare(x, y)
                rows.append((likeness, signed(only_x), signed(only_y)))
        return pd.DataFrame(rows, columns=["likeness", "removed", "added"])

    return compared(a, b)


def compare_versions(text: Column, *others: Column) -> Column:
    """Struct `(fingerprints, likeness)` of a text and other versions of it, in one pass over the texts.

    `fingerprints` has that of `text` first, then one for each of `others`;
    `likeness` has that of `text` to each of `others`, as `difference` gives
    it.  NULL counts as empty.  A text that rows near each other share is
    fingerprinted once.
    """

    @pandas_udf("fingerprints array<string>, likeness array<double>")
    def compared(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        recent = lru_cache(4)(sketch)
        for versions in batches:
            prints = [[recent(t) for t in row] for row in zip(*versions)]
            likeness = [[compare(first, p)[0] for p in rest] for first, *rest in prints]
            yield pd.DataFrame({"fingerprints": prints, "likeness": likeness}, dtype=object)

    return compared(text, *others)
