"""Similarity links equal brute-force Levenshtein; ranked links and folding follow their rules."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tessera.operators import linkage as lk


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


NAMES = ["museo civico", "museo civica", "muse civico", "museo civicoo", "teatro", "teatri", "tea", "te",
         "t", "", "città", "citta", "cittàa", "chiesa", "chiesa ", "ßaval", "saval", "ssaval", "x" * 40, "x" * 39 + "y"]


def test_similarity_links_equal_brute_force(spark):
    rows = [(f"r{i}", n) for i, n in enumerate(NAMES)] + [("dup", "teatro"), ("dup", "chiesa")]
    df = spark.createDataFrame(rows, "id string, value string")
    for k in (0, 1, 2):
        got = {(r.id1, r.id2): r.d for r in lk.similarity_links(df, df, k).collect()}
        want = {}
        for (i1, v1), (i2, v2) in itertools.product(rows, rows):
            d = lev(v1, v2)
            if d <= k:
                want[(i1, i2)] = min(d, want.get((i1, i2), d))
        assert got == want, k


def test_top_links_keeps_best_per_source(spark):
    rows = [("s1", f"t{i:03d}", 1.0 - (i % 7) / 20) for i in range(250)] + [("s2", "t1", 0.5), ("s2", "t2", 0.75)]
    df = spark.createDataFrame(rows, "source string, target string, confidence double")
    out = lk.top_links(df, 100, 0.75).collect()
    s1 = sorted((r for r in out if r.source == "s1"), key=lambda r: r.rank)
    assert len(s1) == 100 and [r.rank for r in s1] == list(range(1, 101))
    want = sorted((r for r in rows if r[0] == "s1" and r[2] >= 0.75), key=lambda r: (-r[2], r[1]))[:100]
    assert [(r.target, r.confidence) for r in s1] == [(t, c) for _, t, c in want]
    assert [(r.target, r.rank) for r in out if r.source == "s2"] == [("t2", 1)]


def test_fold_by_key(spark):
    # Made-up aggregator: files ranked 1..3; equal keys link only across files.
    rows = [
        (1, "a1", 1, "roma"), (1, "a2", 1, "roma"), (1, "b1", 2, "roma"),  # one entity a1
        (1, "a3", 1, "pisa"), (1, "a4", 1, "pisa"),                        # same file only: singletons
        (1, "c1", 3, "lucca"), (1, "b2", 2, "lucca"),                      # entity b2
        (1, "z1", 2, None),                                                # no key: singleton
        (2, "b1", 1, "roma"), (2, "q1", 2, "roma"),                        # other aggregator
    ]
    df = spark.createDataFrame(rows, "group long, record string, rank int, key string")
    got = {(r.group, r.record): r.entity for r in lk.fold_by_key(df).collect()}
    assert got == {
        (1, "a1"): "a1", (1, "a2"): "a1", (1, "b1"): "a1", (1, "a3"): "a3", (1, "a4"): "a4",
        (1, "c1"): "b2", (1, "b2"): "b2", (1, "z1"): "z1", (2, "b1"): "b1", (2, "q1"): "b1",
    }


def test_similarity_plan_is_an_equi_join(spark):
    df = spark.createDataFrame([(f"r{i}", n) for i, n in enumerate(NAMES)], "id string, value string")
    plan = lk.similarity_links(df, df, 1)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_links_are_not_shuffled(spark):
    df = spark.createDataFrame([(f"r{i}", n) for i, n in enumerate(NAMES)], "id string, value string")
    plan = lk.similarity_links(df, df, 1)._jdf.queryExecution().executedPlan().toString()
    above, joined, _ = plan.partition("Join")
    assert joined and "Exchange" not in above and "Aggregate" not in above


def test_best_links_need_few_targets_of_a_name(spark):
    left = spark.createDataFrame([("s", "roma"), ("s", "pisa"), ("t", "pisa")], "id string, value string")
    rows = [(f"{i:02d}", ("roma", "rome", "pisa")[i % 3]) for i in range(60)] + [("00", "pisa"), ("59", "roma")]
    right = spark.createDataFrame(rows, "id string, value string")

    def first(links):
        ranked = links.select(F.col("id1").alias("source"), F.col("id2").alias("target"), (1 - F.col("d") / 4).alias("confidence"))
        return sorted(map(tuple, lk.top_links(ranked, 5).collect()))

    whole, few = lk.similarity_links(left, right, 1), lk.similarity_links(left, right, 1, best=5)
    assert first(few) == first(whole) and len(first(few)) == 10 and few.count() < whole.count()


def edited(rng, text, n):
    """`text` after `n` changes, made up for the test."""
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(text)


def test_distances_that_grow_with_length(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in range(4, 64)]
    left = base + [edited(rng, b, rng.randrange(7)) for b in base for _ in range(3)] + [None]
    right = [edited(rng, b, rng.randrange(7)) for b in base for _ in range(4)] + [None]
    frames = [spark.createDataFrame([(v,) for v in side], "value string") for side in (left, right)]
    got = [tuple(r)[:3] for r in lk.relatively_similar(*frames, 10).collect()]
    want = {(a, b, d) for a in left if a for b in right if b and (d := lev(a, b)) <= max(len(a), len(b)) // 10}
    assert len(got) == len(set(got)) and set(got) == want and max(d for *_, d in want) >= 5


def test_links_by_several_fields(spark, sf0001):
    import duckdb
    from fractions import Fraction

    from tessera.plans.linkage_jobs import link_places_by_fields

    rows = duckdb.sql(f"SELECT DISTINCT g, s, p, o FROM '{sf0001}/quads.parquet' WHERE starts_with(g, 'http://example.org/graph/mapped/')").fetchall()
    places = {(g, s): {} for g, s, p, o in rows if p.endswith("#type") and o.endswith("#POI")}
    for g, s, p, o in rows:
        if (g, s) in places:
            places[g, s].setdefault(p.rsplit("#", 1)[-1], set()).add(o)
    want = {}
    for (g1, s1), a in places.items():
        for (g2, s2), b in places.items() if g1[-1] in "01234567" else ():
            if g2[-1] in "01234567":
                continue
            names = [{n.strip(" ").lower() for n in r.get("name", ())} - {""} for r in (a, b)]
            close = [(x, y) for x in names[0] for y in names[1] if abs(len(x) - len(y)) * 5 < max(len(x), len(y))]
            score = max((1 - 5 * Fraction(lev(x, y), max(len(x), len(y))) for x, y in close), default=0)
            if score <= 0:
                continue
            both = [bool(a[f] & b[f]) for f in ("category", "isInNUTS") if a.get(f) and b.get(f)]
            confidence = (2 * score + sum(both)) / (2 + len(both))
            if confidence >= Fraction(3, 4):
                want[s1, s2] = max(want.get((s1, s2), 0), float(confidence))
    got = {(r.source, r.target): r.confidence for r in link_places_by_fields(spark, sf0001, write=False).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want) and len(want) > 5


def test_merges_go_on_where_the_last_one_ended(spark, sf0001):
    import datetime as dt
    import tempfile

    from tessera.plans.linkage_jobs import merge_changed_members

    first, second = (f"{tempfile.mkdtemp(prefix='merge-')}/run" for _ in range(2))
    now = dt.datetime(2016, 1, 2, tzinfo=dt.timezone.utc)
    merged = merge_changed_members(spark, sf0001, now=now, out=first).collect()
    again = merge_changed_members(spark, sf0001, now=now + dt.timedelta(1), out=second, previous=first).collect()
    assert {r.action for r in merged} == {"merged", "skipped"} and {(r.action, r.matched) for r in again} == {("skipped", 0)}
    assert {r[:2] + r[3:4] for r in map(tuple, merged)} == {r[:2] + r[3:4] for r in map(tuple, again)}
    stamps, later = ({tuple(r) for r in spark.read.parquet(f"{run}/memberships").collect()} for run in (first, second))
    due = {(r.aggregator_id, r.file_id) for r in merged if r.action == "merged"}
    assert stamps == later and {s[:2] for s in stamps if s[3] == now.replace(tzinfo=None)} == due
    master = [sorted(map(str, spark.read.parquet(f"{run}/master").collect())) for run in (first, second)]
    assert master[0] == master[1] != []
