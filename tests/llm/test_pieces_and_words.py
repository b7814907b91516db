"""Spelling variants, fill-in-the-middle examples and SentencePiece ids against brute force and the library."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import piece_codec
from tessera.llm.bpe import tokenizer_path
from tessera.llm.fill_in_middle import WORD, fill_in_middle, restore
from tessera.llm.spelling import spelling_variants, words_in

ODD = [None, "", " ", "▁a", "a<S>b", "<P", "<s> <0x0A> </s>\n\n x", "日本語 テスト 👩‍👧 \x00\x01", "b" * 30_000, "word " * 30_000 + "x", "same", "same"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string")


@pytest.fixture(scope="module")
def pieces():
    return piece_codec.PieceVocabulary(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, pieces, library):
    rng = random.Random(7)
    tokens = list(pieces.merging.ids)
    texts = ODD + [" " * k + "x" * (k % 2) for k in range(70)]
    texts += ["".join(rng.choice("ab theringéß  \n'.,1 2THE▁日👩\t_") for _ in range(rng.randrange(80))) for _ in range(400)]
    texts += ["".join(rng.choices(tokens, k=5)).replace("▁", " ") for _ in range(400)]
    coded = frame(spark, texts).select(
        "doc_id", piece_codec.round_trip(F.col("text"), pieces).alias("both"), piece_codec.encode(F.col("text"), pieces).alias("ids")
    )
    for r in coded.withColumn("text", piece_codec.decode(F.col("ids"), pieces)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.both.ids, "<u4").tolist() == ids and r.ids == ids[1:-1]
        assert r.text == r.both.decoded == library.decode(ids)
    assert coded.limit(0).count() == 0


def test_any_ids_decode_like_the_library(pieces, library):
    rng = random.Random(8)
    for _ in range(5_000):
        ids = [rng.choice([1, 2, 28705, rng.randrange(3, 259), rng.randrange(3, 259), rng.randrange(259, 32_000)]) for _ in range(rng.randrange(7))]
        assert piece_codec.decode_ids(ids, pieces) == library.decode(ids)


def brute_example(key, text, units):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit, split", [(None, list), (WORD, regex.compile(r"^\s+\S+\s*|^\s+|\S+\s*").findall)])
def test_fill_in_middle(spark, unit, split):
    rng = random.Random(9)
    texts = ODD + ["".join(rng.choice("ab<>PSM \n é👩") for _ in range(rng.randrange(40))) for _ in range(500)]
    made = fill_in_middle(frame(spark, texts), "doc_id", **({"unit": unit} if unit else {}))
    rows = made.withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_units, r.middle_units, r.output) == brute_example(r.doc_id, text, split(text))
        assert r.restored == text
    nameless = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert fill_in_middle(nameless, "doc_id").first().n == 9 and made.limit(0).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(words, min_length, min_count, factor):
    counts = {w: n for w, n in Counter(w for w in words if w and "\0" not in w).items() if len(w) >= min_length and n >= min_count}
    found = {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        usual = others and -others[0][0] >= factor * n
        found[w] = (others[0][1] if usual else None, n, len(others), -others[0][0] if usual else None)
    root = lambda w: root(found[w][0]) if found[w][0] else w
    return {(w, f, root(w), n, k, m) for w, (f, n, k, m) in found.items()}


@pytest.mark.parametrize("length, count, factor", [(1, 1, 2), (3, 2, 5)])
def test_spelling_variants(spark, length, count, factor):
    rng = random.Random(10)
    words = [None, "", "a\0b"] + ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(1_500)]
    words += ["aabbaa"] * 700 + ["aabba"] * 130 + ["aabbb"] * 20 + ["aacbb"] * 4 + ["aaaaa", "aaaa"] * 9 + ["😀😀é", "😀é"] * 3
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    rows = spelling_variants(df, length, count, factor).collect()
    assert len(rows) == len({r.word for r in rows}) and {tuple(r) for r in rows} == brute_variants(words, length, count, factor)
    assert spelling_variants(df.limit(0)).count() == 0


def test_words(spark):
    rows = frame(spark, [None, "", "Été d'ÀB×c \u212a1x\nYz"]).select(words_in(F.col("text")).alias("w")).collect()
    assert [r.w for r in rows] == [[], [], ["Été", "d", "Àb×c", "x", "yz"]]
