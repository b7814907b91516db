"""Connected components equal union-find on random graphs, long chains included."""

from __future__ import annotations

import random

from tessera.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def check(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_random_graphs(spark):
    rng = random.Random(7)
    for n, m in [(30, 20), (200, 150), (500, 700)]:
        edges = [(f"n{rng.randrange(n):04d}", f"n{rng.randrange(n):04d}") for _ in range(m)]
        check(spark, [e for e in edges if e[0] != e[1]] or [("a", "b")])


def test_long_chain_and_star(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    rng = random.Random(3)
    rng.shuffle(chain)
    star = [("hub", f"s{i:03d}") for i in range(200)]
    check(spark, chain + star + [("x", "y"), ("y", "x")])
