"""Connected components ("smushing"): records joined by links share one entity.

The algorithm is the alternating large-star / small-star scheme of Kiveris et
al. (SoCC 2014), written as DataFrame aggregations and joins.  Each round
re-points every node at the smallest node it can see; it stops when the edge
set is a forest of depth-one stars, whose roots are the component minima.
Each round is written to the shared folder so lineage stays short and a lost
executor only replays the current round.  Work per round is linear in the
edge count; the links of a hub node are split over tasks (see `_smallest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import staged


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, written out.

    As a written table it joins like any other: adaptive execution can then
    split a hub's links over many tasks, which it does not do for a join that
    reads an aggregate on the same key.
    """
    return staged(links.groupBy("u").agg(F.min("v").alias("m")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(_smallest(both), "u")
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = _smallest(edges)
    to_min = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return to_min.unionByName(smallest.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    tagged = edges.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    bad = (
        tagged.groupBy("n")
        .agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
        .where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of `edges` with the smallest node of its component.

    Returns `(node, component)` for each node that is an end of some edge.
    Nodes are compared in their column type's order (binary for strings).
    Nodes in no edge are singletons and are left to the caller.
    """
    e = staged(
        edges.select(F.greatest(F.col(src), F.col(dst)).alias("u"), F.least(F.col(src), F.col(dst)).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "components",
    )
    while not _is_star_forest(e):
        e = staged(_small_star(staged(_large_star(e), "components")), "components")
    children = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return children.unionByName(roots)


def label_nodes(nodes: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Attach `component` to `nodes`; nodes absent from `components` are their own component."""
    return (
        nodes.join(components.withColumnRenamed("node", node_col), node_col, "left")
        .withColumn("component", F.coalesce(F.col("component"), F.col(node_col)))
    )
