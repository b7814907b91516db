"""Encode texts with a SentencePiece vocabulary of merge type, and decode token ids.

Every prefix of a text has one encoding, so it has one last token.  A table
holds that token for each prefix: an automaton finds all tokens that end at a
position, and the last token of the prefix is the one that stays apart from
the last token of what stands before it.  Reading the table from the end of
the text backwards gives the ids.  No merge is ever carried out.

Texts are cut where no token can stand on both sides: before a run of spaces,
and between groups of characters that no token mixes, such as letters and
punctuation.  Characters that no token holds become bytes.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.bpe import Vocabulary

#: Stands for a space in the tokens of a model file.
SPACE = "▁"
#: Chunks whose ids a worker keeps; the table is cleared beyond it, which costs time but changes no id.
TABLE_SIZE = 1_000_000


class PieceVocabulary:
    """Tokens of a merge-type SentencePiece model whose texts are taken as they are, with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.read(f.read())

    def __reduce__(self) -> tuple:
        """Tasks get the model file's bytes; a worker reads them once for all its tasks."""
        return kept_vocabulary, (self.model,)

    @cached_property
    def encoder(self) -> PieceEncoder:
        """An encoder that keeps the chunks it has learnt from task to task."""
        return PieceEncoder(self)

    def read(self, data: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.model = data
        if model.normalize("\ufb01  a") != f"{SPACE}\ufb01{SPACE}{SPACE}a":
            raise ValueError("the model changes texts before it encodes them")
        numbers = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ids = {
            model.id_to_piece(i).replace(SPACE, " "): i
            for i in numbers
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
        }
        merges = {
            (ids[t[:k]], ids[t[k:]]): (-model.get_score(i), i)
            for t, i in ids.items()
            for k in range(1, len(t))
            if t[:k] in ids and t[k:] in ids
        }
        self.merging = Vocabulary(ids, merges, {})
        self.chunk = "|".join([*(f" *[{re.escape(g)}]+" for g in connected_letters(ids)), " +", "."])
        # A token can be the sum of several pairs, but its own text is always merged in the same order.
        self.merging.halves = {i: (*pair, merges[pair][0]) for t, i in ids.items() if (pair := self.last_merge(t))}
        self.names = {i: t.encode() for t, i in ids.items()} | {i: bytes((b,)) for b, i in enumerate(self.bytes)}

    def last_merge(self, token: str) -> tuple[int, int] | None:
        """The pair that makes up `token` when its text is merged; None for single characters and for tokens never reached."""
        merges, parts = self.merging.merges, [self.merging.ids.get(c, -1) for c in token]
        while len(parts) > 2:
            rank, i = min((merges[p][0], i) if (p := (parts[i], parts[i + 1])) in merges else (float("inf"), i) for i in range(len(parts) - 1))
            if rank == float("inf"):
                return None
            parts[i : i + 2] = [merges[parts[i], parts[i + 1]][1]]
        return tuple(parts) if tuple(parts) in merges else None


def connected_letters(tokens: Iterable[str]) -> list[str]:
    """Characters in groups that no token mixes; those that have no neighbour in any token share a group."""
    groups = {}
    for token in tokens:
        letters = set(token.lstrip(" "))
        joined = set().union(letters, *(groups[c] for c in letters if c in groups))
        if len(joined) > max((len(groups.get(c, "")) for c in letters), default=0):
            groups.update(dict.fromkeys(joined, joined))
    distinct = {id(g): "".join(sorted(g)) for g in groups.values()}.values()
    return [g for g in distinct if len(g) > 1] + ["".join(g for g in distinct if len(g) == 1)]


@lru_cache(maxsize=1)
def kept_vocabulary(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model file's bytes; a process keeps the latest."""
    vocabulary = PieceVocabulary.__new__(PieceVocabulary)
    vocabulary.read(model)
    return vocabulary


class Seams(dict):
    """Whether a token stays apart from the one before it, by the id of that one; each pair is tested once."""

    def __init__(self, merging: Vocabulary, token: int):
        super().__init__()
        self.merging, self.token = merging, token

    def __missing__(self, left: int) -> bool:
        self[left] = apart = self.merging.stays_apart(left, self.token)
        return apart


class PieceEncoder(dict):
    """Packed ids by chunk; missing chunks are encoded through the prefix table."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        merging = vocabulary.merging
        self.bytes = [np.array(i, "<u4").tobytes() for i in vocabulary.bytes]
        self.automaton = ahocorasick.Automaton()
        self.seams = []
        for token, i in merging.ids.items():
            if len(token) == 1 or i in merging.halves:
                self.seams.append(Seams(merging, i))
                self.automaton.add_word(token, (i, len(token), self.seams[-1], np.array(i, "<u4").tobytes()))
        self.automaton.make_automaton()
        self.chunk = re.compile(vocabulary.chunk, re.DOTALL)

    def prefix_table(self, chunk: str) -> list[tuple | None]:
        """The last token of each prefix of `chunk`, from the empty one on, as id, length, seams and packed id."""
        last = [None] * (len(chunk) + 1)
        for at, token in self.automaton.iter(chunk):
            if last[at + 1] is None:
                start = at + 1 - token[1]
                if not start or token[2][last[start][0]]:
                    last[at + 1] = token
        return last

    def __missing__(self, chunk: str) -> bytes:
        last, at, ids = self.prefix_table(chunk), len(chunk), []
        if last[at]:
            while at:
                _, length, _, packed = last[at]
                ids.append(packed)
                at -= length
            ids.reverse()
        else:  # one character that no token holds
            ids = [self.bytes[b] for b in chunk.encode()]
        packed = b"".join(ids)
        if len(chunk) <= 64:
            if len(self) >= TABLE_SIZE:
                self.clear()
                for seam in self.seams:
                    seam.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of `text` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.chunk.findall(" " + text.replace(SPACE, " "))))


def one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """Replace each byte that belongs to no character by one replacement character."""
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("one_mark_a_byte", one_mark_a_byte)


def decode_ids(ids: list[int], vocabulary: PieceVocabulary) -> str:
    """The text of token ids: begin and end ids give nothing, nor does the space put before every text."""
    runs, control = [[]], (vocabulary.begin, vocabulary.end)
    if control[0] in ids or control[1] in ids:
        for i in ids:
            runs.append([]) if i in control else runs[-1].append(i)
        runs = [r for r in runs if r] or [[]]
    else:
        runs = [ids]
    raw = [b"".join(map(vocabulary.names.__getitem__, r)) for r in runs]
    if runs[0] and runs[0][0] not in vocabulary.bytes:
        raw[0] = raw[0].removeprefix(b" ")
    return "".join(r.decode("utf-8", "one_mark_a_byte") for r in raw)


def round_trip(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Struct `(ids, decoded)` of a text column, made in one pass.

    `ids` holds the token ids with begin and end ids as little-endian unsigned
    32-bit integers, `decoded` the text they decode to.  NULL counts as an
    empty text, which has only the begin and end ids.
    """

    @pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = vocabulary.encoder
        begin, end = (np.array(i, "<u4").tobytes() for i in (vocabulary.begin, vocabulary.end))
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            decoded = [decode_ids(np.frombuffer(i, "<u4").tolist(), vocabulary) for i in ids]
            yield pd.DataFrame({"ids": [begin + i + end for i in ids], "decoded": decoded}, dtype=object)

    return both(text)


def encode(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Token ids of a text column as an array of integers, without begin and end ids; NULL and empty texts have none."""

    @pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.encoder
        for texts in batches:
            yield pd.Series([np.frombuffer(encoder.encode(t), "<i4") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The text of an array of token ids; NULL and empty arrays give an empty text, NULL ids nothing.

    An id outside the vocabulary is an error.
    """

    @pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: "" if a is None else decode_ids(list(a), vocabulary))

    return text(F.filter(ids, lambda i: i.isNotNull()))
