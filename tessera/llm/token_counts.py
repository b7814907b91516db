"""Token counts of whole texts from a transducer that never builds the tokens.

A byte-pair encoding can be read left to right: the last token of each prefix
is the one token ending there that may follow the last token of what stands
before it.  What matters for the rest of a word is therefore only its longest
ending that can still grow into a token, with the last token before each byte
of that ending.  These situations are the states of a deterministic
transducer; each transition reads a byte and carries the change of the token
count.  States are compiled when a text first reaches them and serve every
later word with the same ending.

Texts are read in blocks.  The map of a block holds what is certain whatever
comes before and after it (the tokens between its first and last certain
boundary) and the two open ends; maps compose associatively, so the blocks of
a very long text are combined by a prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.bpe import Vocabulary, byte_letters
from tessera.llm.rows import packed, unpacked

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space with the visible characters after it.  Tokens never span two of these.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The words within a piece, as the byte-level tokenizers split them.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK = 1 << 16
#: Entries kept by a worker's tables; they are cleared beyond it, which costs time but changes no count.
TABLE_SIZE = 400_000

BlockMap = tuple[str, int, str] | str


class CountingTransducer:
    """Counts the tokens of words byte by byte.

    A state lists, for each ending that can still grow into a token, the last
    token before it and how many tokens fewer the text before it has.
    """

    def __init__(self, vocabulary: Vocabulary):
        to_byte = {c: b for b, c in enumerate(byte_letters())}
        self.vocabulary = vocabulary
        self.tokens = {
            bytes(to_byte[c] for c in t): i
            for t, i in vocabulary.ids.items()
            if t not in vocabulary.special and all(c in to_byte for c in t) and vocabulary.is_genuine(t)
        }
        self.growing = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.clear()

    def clear(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of `state` on `byte`: next state and change of the count."""
        grown = [(ending + bytes((byte,)), last, fewer) for ending, last, fewer in self.states[state]]
        for ending, last, fewer in grown:  # exactly one fits
            token = self.tokens.get(ending)
            if token is not None and (last is None or self.vocabulary.stays_apart(last, token)):
                break
        change = fewer + 1
        key = (*((e, t, n - change) for e, t, n in grown if e in self.growing), (b"", token, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.moves[state << 8 | byte] = move = (number, change)
        return move

    def count(self, word: bytes) -> int:
        if len(self.moves) >= TABLE_SIZE:
            self.clear()
        state = total = 0
        moves = self.moves
        for byte in word:
            state, change = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


class PieceCounts(dict):
    """Token counts by piece; missing ones are read by the transducer."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        if piece[piece[0] == " " :].isalpha():  # one word
            n = self.transducer.count(piece.encode())
        else:
            n = sum(self.transducer.count(w.encode()) for w in WORD.findall(piece))
        if len(piece) <= 64:
            if len(self) >= TABLE_SIZE:
                self.clear()
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, PIECE.findall(text)))

    def block_map(self, block: str) -> BlockMap:
        """`(open start, tokens between, open end)`, or the block itself if it has no certain boundary."""
        pieces = PIECE.findall(block)
        if len(pieces) < 3:
            return block
        return pieces[0], sum(map(self.__getitem__, pieces[1:-1])), pieces[-1]

    def compose(self, a: BlockMap, b: BlockMap) -> BlockMap:
        """The map of two neighbouring blocks; associative."""
        if isinstance(a, str):
            return a + b if isinstance(b, str) else (a + b[0], *b[1:])
        if isinstance(b, str):
            return *a[:2], a[2] + b
        return a[0], a[1] + self.of(a[2] + b[0]) + b[1], b[2]

    def total(self, text: str) -> int:
        """Tokens of `text`, its blocks composed pairwise in rounds."""
        if len(text) <= BLOCK:
            return self.of(text)
        maps = [self.block_map(text[i : i + BLOCK]) for i in range(0, len(text), BLOCK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.of(whole) if isinstance(whole, str) else self.of(whole[0]) + whole[1] + self.of(whole[2])


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a text column under a byte-level vocabulary (bigint).

    NULL and empty texts have 0.  Special strings inside a text count as one
    token each, as tokenizer libraries do by default.
    """

    @pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(CountingTransducer(vocabulary))
        special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        for texts in batches:
            out = []
            for t in texts:
                parts = special.split(t) if t else [""]
                out.append(len(parts) - 1 + sum(map(counts.total, parts)))
            yield pd.Series(out, dtype="int64")

    return tokens(text)


def with_token_counts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", limit: int = 512) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    NULL texts count as empty.  Columns of `df` with these names are replaced.
    Rows are independent: repeated rows give repeated results.
    """
    rows = packed(df, n_bytes=F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), n_tokens=count_tokens(F.col(text), vocabulary))
    return unpacked(rows.withColumn("over_limit", F.col("n_tokens") > limit), "n_bytes", "n_tokens", "over_limit")
