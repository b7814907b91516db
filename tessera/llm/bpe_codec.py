"""Encode texts with a word-end byte-pair vocabulary, and decode token ids.

Greedy longest match proposes tokens for all words of a batch that are new to
the worker.  A proposal is the true encoding exactly when every two adjacent
tokens stay apart if merged from scratch, so the distinct adjacent pairs are
looked up at once in a sorted table of verdicts.  Only words with a failing
pair are merged step by step.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tessera.llm.bpe import Vocabulary, byte_letters

#: Runs of characters that are not white space in Unicode.
CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Words within such a run.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Chunks whose ids a worker keeps; the table is cleared beyond it, which costs time but changes no id.
TABLE_SIZE = 400_000


class Encoder:
    """Encodes texts batch by batch, remembering the ids of chunks it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        special = set(vocabulary.special)
        self.proposals = {t: i for t, i in vocabulary.ids.items() if t not in special}
        self.starts = {t[:n] for t in self.proposals for n in range(1, len(t) + 1)}
        self.names = {i: t for t, i in vocabulary.ids.items()}
        self.known = np.empty(0, np.int64)
        self.verdicts = np.empty(0, bool)
        self.chunks: dict[str, bytes] = {}
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if special else None

    def propose(self, letters: str) -> list[int]:
        """Greedy longest match; the word-end mark stays with the last letter."""
        out, at, n = [], 0, len(letters)
        body = n - len(self.vocabulary.word_end)
        while at < n:
            end = at + 1
            while end <= n and (part := letters[at:end]) in self.starts:
                if part in self.proposals and (end < body or end == n):
                    best, stop = self.proposals[part], end
                end += 1
            out.append(best)
            at = stop
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays apart; a first token alone comes with itself negated as `left`."""
        pairs, back = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
        if len(self.known) > 4 * TABLE_SIZE:
            self.known, self.verdicts = self.known[:0], self.verdicts[:0]
        at = np.searchsorted(self.known, pairs)
        new = np.ones(len(pairs), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != pairs[inside]
        verdicts = [self.stays_apart(p >> 32, p & 0xFFFFFFFF) for p in pairs[new].tolist()]
        self.known = np.insert(self.known, at[new], pairs[new])
        self.verdicts = np.insert(self.verdicts, at[new], verdicts)
        return self.verdicts[np.searchsorted(self.known, pairs)][back]

    def stays_apart(self, left: int, right: int) -> bool:
        if left < 0:
            return self.vocabulary.is_genuine(self.names[right])
        return self.vocabulary.stays_apart(left, right)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word: speculate, verify all pairs at once, merge what failed."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) + self.vocabulary.word_end for w in words]
        found = [self.propose(s) for s in spelled]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = np.cumsum(sizes) - sizes
        left = np.concatenate([[-1], flat[:-1]])
        left[starts] = -1
        good = np.logical_and.reduceat(self.compatible(left, flat), starts)
        for i in np.flatnonzero(~good).tolist():
            found[i] = self.vocabulary.merge(spelled[i])
        return found

    def learn(self, new: list[str]) -> None:
        """Add the ids of new white-space-free chunks."""
        split = [[c] if c.isalpha() else WORD.findall(c) for c in new]
        words = list({w for ws in split for w in ws})
        if words:
            ids = {w: np.array(i, "<u4").tobytes() for w, i in zip(words, self.encode_words(words))}
            self.chunks.update((c, b"".join(map(ids.__getitem__, ws))) for c, ws in zip(new, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.special.split(t) if self.special else [t] for t in texts]
        # Lower-casing goes letter by letter: a capital sigma never becomes the word-final form.
        chunks = [
            [p if k % 2 else CHUNK.findall(unicodedata.normalize("NFC", p).replace("Σ", "σ").lower()) for k, p in enumerate(parts)]
            for parts in split
        ]
        new = {c for parts in chunks for found in parts[::2] for c in found}.difference(self.chunks)
        if len(self.chunks) + len(new) > TABLE_SIZE:
            self.chunks.clear()
            new = {c for parts in chunks for found in parts[::2] for c in found}
        self.learn(list(new))
        special = {s: np.array(i, "<u4").tobytes() for s, i in self.vocabulary.special.items()}
        return [
            b"".join(special[found] if k % 2 else b"".join(map(self.chunks.__getitem__, found)) for k, found in enumerate(parts))
            for parts in chunks
        ]


def in_blocks(texts: pd.Series, characters: int = 3_000_000) -> Iterator[list[str]]:
    """The texts of a batch in turn, some million characters at a time (at least one text)."""
    block, size = [], 0
    for t in texts:
        block.append(t or "")
        size += len(block[-1])
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


class Decoder:
    """Turns packed token ids back into text: their names in the vocabulary, joined with spaces."""

    def __init__(self, vocabulary: Vocabulary):
        self.names = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}

    def decode(self, ids: bytes | None) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as an array of integers, without added special tokens.

    NULL and empty texts give no ids (an empty array).  Special strings inside
    a text become their own ids.
    """

    @pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            packed = (i for block in in_blocks(texts) for i in encoder.encode(block))
            yield pd.Series([np.frombuffer(i, "<i4") for i in packed], dtype=object)

    return ids(text)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct `(ids, decoded)`: the ids of `encode` as little-endian unsigned 32-bit integers, and the text they decode to.

    Both are made in one pass over the texts; NULL and empty texts give empty values.
    """

    @pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for texts in batches:
            ids = [i for block in in_blocks(texts) for i in encoder.encode(block)]
            yield pd.DataFrame({"ids": ids, "decoded": map(decoder.decode, ids)}, dtype=object)

    return both(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; NULL and empty arrays give an empty text.

    An id outside the vocabulary is an error.
    """

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(vocabulary)
        for arrays in batches:
            yield arrays.map(lambda a: decoder.decode(b"" if a is None else np.asarray(a, "<u4").tobytes()))

    return text(ids)
