"""Corpus operators against brute force and the tokenizer libraries, odd rows included."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import Vocabulary, tokenizer_path
from tessera.llm.bpe_codec import decode, encode, round_trip
from tessera.llm.decontamination import MASKS, contaminated, without_contaminated
from tessera.llm.language_id import learn_languages
from tessera.llm.paragraph_sketch import compare, compare_versions, difference, fingerprint, paragraphs, sketch
from tessera.llm.quality import learn_quality
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.sharding import balanced_shards
from tessera.llm.simhash import covering, keep_one_each, linked, near_duplicate_groups
from tessera.llm.token_counts import BLOCK, CountingTransducer, PieceCounts, with_token_counts
from tessera.llm.tool_calls import call_steps, link_tool_calls

ODD = [None, "", "   ", "a", "don't WE'LL\n\n x<|endoftext|>y <|startoftext|>", "ΑΣ Σ İI é é ½ 3", "\x1c\x1d a\x1c b",
       "日本語 テスト 👩‍👧", "b" * 30_000, "word " * 30_000 + "x"]


def made_up(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab theringéß  \n'.,1 2THE") for _ in range(rng.randrange(80))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_tokens_equal_the_library(spark):
    texts = ODD + made_up(400)
    df = frame(spark, texts).withColumn("n_tokens", F.lit("clash"))
    counts = {r.doc_id: r for r in with_token_counts(df, Vocabulary.load(tokenizer_path("byte_bpe_50k.json"))).collect()}
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (counts[i].n_tokens, counts[i].n_bytes, counts[i].over_limit) == (n, len((t or "").encode()), n > 512)


def test_block_maps_compose_to_the_whole():
    counts = PieceCounts(CountingTransducer(Vocabulary.load(tokenizer_path("byte_bpe_50k.json"))))
    for text in (" a bc  the\n" * 12_000, "x" * (2 * BLOCK + 5), " " * (BLOCK + 3) + "then"):
        assert counts.total(text) == counts.of(text)


def test_codec_equals_the_library(spark):
    texts = ODD + made_up(400, 1)
    vocabulary = Vocabulary.load(tokenizer_path("word_bpe_49k.json"))
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    df = frame(spark, texts).select("doc_id", encode(F.col("text"), vocabulary).alias("ids"), round_trip(F.col("text"), vocabulary).alias("both"))
    for r in df.withColumn("text", decode(F.col("ids"), vocabulary)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and np.frombuffer(r.both.ids, "<u4").tolist() == ids
        assert r.text == r.both.decoded == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_recover_the_differing_paragraphs(spark):
    rng = random.Random(2)
    lines = [f"line {i} of an invented text\n" for i in range(400)]
    for n in (0, 1, 3, 40, 400):
        old = rng.sample(lines, n)
        new = [x for x in old if rng.random() < 0.7] + ["new\n", "new\n"]
        a, b = set(paragraphs("".join(old))), set(paragraphs("".join(new)))
        likeness, removed, added = compare(sketch("".join(old)), sketch("".join(new)))
        assert (set(removed), set(added)) == (a - b, b - a) and likeness == pytest.approx(2 * len(a & b) / (len(a) + len(b)))
    rows = frame(spark, ODD).select(fingerprint(F.col("text")).alias("f")).withColumn("d", difference(F.col("f"), F.col("f"))).collect()
    assert all(r.d.likeness == 1 and r.d.removed == [] for r in rows) and rows[0].f == rows[1].f
    versions = frame(spark, [*ODD, "".join(lines)]).select("text", compare_versions(F.col("text"), F.lit("".join(lines[:300]))).alias("v"))
    for text, (prints, likeness) in versions.collect():
        assert prints == [sketch(text), sketch("".join(lines[:300]))] and likeness == [compare(*prints)[0]]


def test_short_texts_are_like_their_edited_versions():
    for n in (24, 30, 47):
        words = [f"word{i}" for i in range(n)]
        edited = words[: n * 2 // 3] + ["other"] * (n - n * 2 // 3)
        assert compare(sketch(" ".join(words)), sketch(" ".join(edited)))[0] > 0


def brute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    grams = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [b" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("thorn hewh edon reti") + str(rng.randrange(50)) for _ in range(300)) for _ in range(12)]
    texts = ODD + base + [b.replace(b.split()[5], "other", 1) for b in base for _ in range(2)] + base[:3]
    prints = [brute_simhash(t) for t in texts]
    rows = {r.doc_id: r for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == components(prints)
    assert {r.doc_id for r in keep_one_each(frame(spark, texts)).collect()} == set(components(prints))


def test_shared_bytes_always_contain_a_posted_set():
    from itertools import combinations

    assert all(any(set(s) <= set(c) for s in covering(5)) for c in combinations(range(8), 5))
    rng = np.random.default_rng(0)
    prints = np.unique(rng.integers(0, 1 << 62) ^ (1 << rng.integers(0, 62, (500, 4))).sum(axis=1))
    links = linked(prints, 3)
    root = {int(p): int(p) for p in prints} | {a: b for a, b in links}
    groups = components(prints.tolist())
    assert len(set(root.values())) == len(set(groups))


def brute_repeats(texts, length, keep_first):
    places = defaultdict(list)
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        for s in range(len(raw) - length + 1):
            places[raw[s : s + length]].append((i, s))
    out = {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - length + 1):
            at = places[raw[s : s + length]]
            if len(at) > 1 and (not keep_first or at[0] < (i, s)):
                gone[s : s + length] = b"\1" * length
        out[i] = (bytes(x for x, g in zip(raw, gone) if not g), sum(gone))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages(spark, keep_first):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["the", "an", "ré", "tion"]) + rng.choice(["xy", "q", "on"]) for _ in range(n))
    passages = [words(60) for _ in range(3)] + [words(18)]
    texts = [None, "", "a" * 700, "ab" * 400]
    texts += [" ".join([words(rng.randrange(1, 50)), rng.choice(passages)[rng.randrange(20) :], words(9)]) for _ in range(60)]
    texts += texts[10:14]
    rows = remove_repeats(frame(spark, texts).repartition(4), keep_first=keep_first).collect()
    expected = brute_repeats(texts, 200, keep_first)
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in rows} == expected
    rows = remove_repeats(frame(spark, texts), keep_first=keep_first, as_text=True).collect()
    assert {r.doc_id: r.kept for r in rows} == {i: kept.decode("utf-8", "ignore") for i, (kept, _) in expected.items()}


def test_benchmark_passages(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") + rng.choice("aeiou") for _ in range(n)]
    items = [words(20) for _ in range(5)]
    changed = items[1][:7] + ["other"] + items[1][8:]
    texts = [None, "", " ".join(words(300)), " ".join(words(9) + items[0] + words(30)), ", ".join(words(4) + changed).upper(), " ".join(items[2][:8])]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (8, "too short")], "item_id long, text string")
    docs = frame(spark, texts)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(3, 0), (4, 1)}
    assert {r.doc_id for r in without_contaminated(docs, benchmark).collect()} == {0, 1, 2, 5}
    assert contaminated(docs, benchmark.limit(0)).count() == contaminated(docs.limit(0), benchmark).count() == 0


def test_masks_allow_two_changed_words_in_thirteen():
    from itertools import combinations

    for changed in combinations(range(13), 2):
        assert any(all(s + o not in changed for o in m) for m in MASKS for s in range(13 - m[-1]))


def test_passages_with_two_changed_words_are_found(spark):
    from itertools import combinations

    item = [f"word{i}" for i in range(13)]
    pairs = list(combinations(range(13), 2))
    texts = [" ".join(["before", *("other" if i in pair else w for i, w in enumerate(item)), "after"]) for pair in pairs]
    clean = [" ".join([*item[:7], *["other"] * 9]), " ".join(["other", *item[1:4], "other", *item[5:8], "other", *item[9:]])]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.evidence for r in contaminated(frame(spark, texts + clean), benchmark).collect()}
    assert set(found) == set(range(len(pairs))) and min(found.values()) == 7


def test_shards(spark):
    rows = [(i, i * 7 % 90) for i in range(500)] + [(None, None), (3, 21), (3, 21)]
    df = spark.createDataFrame(rows, "doc_id long, size long").withColumn("shard", F.lit("clash"))
    out = balanced_shards(df, F.col("size"), [F.col("doc_id")], 4).collect()
    totals, slots = defaultdict(int), defaultdict(list)
    for r in out:
        totals[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
    assert len(out) == len(rows) and max(totals.values()) - min(totals.values()) <= 180
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(df.limit(0), F.col("size"), [F.col("doc_id")], 4).count() == 0


def test_models_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    used = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    model = learn_quality(docs, labels.where(used))
    scored = docs.join(labels.where(~used), "doc_id").select(((model.score(F.col("text")) >= 0.5) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert scored.agg(F.avg("right")).first()[0] > 0.95
    languages = learn_languages(docs.where(used))
    found = docs.where(~used & F.col("lang").isNotNull()).select((languages.predict(F.col("text"))["language"] == F.col("lang")).cast("int").alias("right"))
    assert found.agg(F.avg("right")).first()[0] > 0.95
    odd = frame(spark, [None, "", "12 !"]).select(languages.predict(F.col("text")).alias("p"), model.score(F.col("text")).alias("s")).collect()
    assert all(r.p.language == "und" and 0 <= r.s <= 1 for r in odd)
    assert learn_languages(docs.limit(0)).languages == [] and learn_quality(docs, labels.limit(0)).threshold == 0


def test_tool_calls(spark):
    # The calls are made up for this test.
    calls = spark.createDataFrame(
        [("a", "find", '{"q": "x",  "n": 2}', []), ("b", "find", '{"n": "2", "z": 1}', ["a"]), ("c", "find", "{oops", ["b", "a"]),
         ("d", "other", '{"q":{"b":1,"a":[true]}}', ["e"]), ("e", "find", '{"q": ""}', ["d"]), (None, "find", None, None)],
        "call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("a", "found"), ("a", "later"), ("b", None), ("zz", "lost")], "call_id string, output string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert [rows[i].step for i in "abcde"] == [0, 1, 2, None, None]
    assert rows["a"].problems == [] and rows["a"].record == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    assert rows["b"].problems == ["missing:q", "type:n", "unknown:z"]
    assert rows["c"].problems == ["arguments", "result"]
    assert rows["d"].problems == ["needs", "result", "tool"] and '{"q":{"a":[true],"b":1}}' in rows["d"].record
    assert len(rows) == 6


def brute_steps(needs):
    steps = {}
    while ready := [c for c in needs if c not in steps and all(n in steps for n in needs[c] if n in needs)]:
        steps |= {c: max((steps[n] + 1 for n in needs[c] if n in needs), default=0) for c in ready}
    return steps


def test_call_order(spark):
    # The calls are made up for this test: a long chain, a hub, circles of one to four, and random needs.
    rng = random.Random(6)
    needs = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(70)}
    needs |= {f"h{i}": ["c40", "nowhere"] for i in range(30)} | {"x0": ["x0"], "x1": ["x0", "c3"]}
    needs |= {f"r{n}{i}": [f"r{n}{(i + 1) % n}"] for n in (2, 3, 4) for i in range(n)} | {"after": ["r31", "c1"]}
    needs |= {f"d{i}": [f"d{rng.randrange(i)}" for _ in range(rng.randrange(4))] if i else [] for i in range(120)}
    needs |= {f"m{i}": [f"m{j}" for j in range(3) if j != i] for i in range(3)}
    calls = spark.createDataFrame([*needs.items(), (None, ["c1"]), ("c0", None), ("c0", [None])], "call_id string, needs array<string>")
    assert {r.call_id: r.step for r in call_steps(calls).collect()} == brute_steps(needs)
    assert call_steps(calls.limit(0)).count() == 0
