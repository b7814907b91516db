"""Record linkage: similarity joins on names, ranked links, folding sources into entities.

A similarity join under a Levenshtein bound `k` would plan as a
nested loop, so candidates come from an equi-join on deletion variants
(symmetric-deletion candidates): two values within distance `k` share a
value obtained by deleting at most `k` characters from each.  Variants are
nearly unique keys, so a common name prefix does not create a hot join key.
Matching runs on distinct values first; records are joined back only for
the value pairs that pass, and the exact distance is checked with
`levenshtein(a, b, k)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components, label_nodes


def deletion_variants(value: Column, k: int) -> Column:
    """The value and every string made by deleting up to `k` of its characters (distinct)."""
    out = F.array(value)
    for _ in range(k):
        out = F.array_distinct(
            F.flatten(
                F.transform(
                    out,
                    lambda v: F.array_union(
                        F.array(v),
                        F.transform(
                            F.sequence(F.lit(1), F.greatest(F.char_length(v), F.lit(1))),
                            lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.lit(1 << 30))),
                        ),
                    ),
                )
            )
        )
    return out


def similar_values(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """`(v1, v2, d)` for distinct values of `left.value` and `right.value` within Levenshtein distance `k`.

    Distances count Unicode code points.  With `k == 0` this is an equi-join.
    """
    lv = left.select(F.col("value").alias("v1")).where(F.col("v1").isNotNull()).distinct()
    rv = right.select(F.col("value").alias("v2")).where(F.col("v2").isNotNull()).distinct()
    if k == 0:
        return lv.join(rv, F.col("v1") == F.col("v2")).select("v1", "v2", F.lit(0).alias("d"))
    lk = lv.select("v1", F.explode(deletion_variants(F.col("v1"), k)).alias("key"))
    rk = rv.select("v2", F.explode(deletion_variants(F.col("v2"), k)).alias("key"))
    cand = lk.join(rk, "key").select("v1", "v2").distinct()
    d = F.levenshtein("v1", "v2", k)
    return cand.select("v1", "v2", d.alias("d")).where(F.col("d") >= 0)


def relatively_similar(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """`(v1, v2, d, length)` for distinct values of `left.value` and `right.value` whose distance `d` suits their length.

    `d` is at most `percent` hundredths of `length`, that of the longer value,
    rounded down.  Values that may differ in two characters or fewer meet in
    deletion variants.  Longer ones are cut into one piece more than they may
    have differences, so one piece stands unchanged in the other value, moved
    by no more places than there are differences.
    """
    sides = left.select("value", F.lit(True).alias("is_left")).union(right.select("value", F.lit(False).alias("is_left")))
    values = sides.where(F.col("value").isNotNull()).distinct().withColumn("n", F.char_length("value"))

    def bound(n: Column) -> Column:
        return F.floor(n * percent / 100).cast("int")

    value, n = F.col("value"), F.col("n")
    own = bound(n)
    variants = F.when(own == 0, F.array("value")).when(own == 1, deletion_variants(value, 1)).when(own == 2, deletion_variants(value, 2))
    keyed = values.select("value", "is_left", F.explode(variants).alias("key"))

    def pieces(longer: Column, moves: Column) -> Column:
        """`(longer, i, text)` of each piece of a value with `longer` characters, taken from `value` moved by each of `moves`."""
        parts = bound(longer) + 1
        at = lambda i: F.floor(i * longer / parts).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.transform(
            F.filter(moves, lambda m: (at(i) + m >= 0) & (at(i) + m < n)),
            lambda m: F.struct(longer.alias("longer"), i.alias("i"), value.substr(at(i) + m + 1, at(i + 1) - at(i)).alias("text")))))

    whole = values.where(own > 2).select("value", "is_left", F.explode(pieces(n, F.array(F.lit(0)))).alias("key"))
    longest = F.floor(n * 100 / (100 - percent)).cast("int")
    lengths = F.filter(F.sequence(n, longest), lambda m: bound(m) > 2)
    shorter = values.where(bound(longest) > 2).select(
        "value", "is_left", F.explode(F.flatten(F.transform(lengths, lambda m: pieces(m, F.sequence(-bound(m), bound(m)))))).alias("key")
    )

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        pairs = a.alias("a").join(b.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.is_left") != F.col("b.is_left")))
        first = lambda x, y: F.when(F.col("a.is_left"), F.col(f"{x}.value")).otherwise(F.col(f"{y}.value"))
        return pairs.select(first("a", "b").alias("v1"), first("b", "a").alias("v2"))

    candidates = met(keyed.where("is_left"), keyed.where("NOT is_left")).union(met(shorter, whole)).distinct()
    length = F.greatest(F.char_length("v1"), F.char_length("v2"))
    return candidates.select("v1", "v2", F.levenshtein("v1", "v2").alias("d"), length.alias("length")).where(F.col("d") <= bound(F.col("length")))


def weighted_links(source: DataFrame, target: DataFrame, weights: dict[str, int], name_weight: int = 2, percent: int = 20,
                   min_percent: int = 75) -> DataFrame:
    """`(source, target, confidence)` for records alike in a weighted mean of several fields.

    Records are `(id, name, ...)` with an array of values per field, in which
    the best pair of values counts.  Names must be there and score 1 less
    their distance over `percent` hundredths of the longer name; they need more than 0.  The
    fields of `weights` score 1 if a value is equal and 0 if not, and are left
    out where a side has none.  Links reach `min_percent` hundredths, reckoned
    in whole numbers.  An id on several records keeps its best link.
    """
    names = lambda df: df.select(F.explode("name").alias("value"))
    # The lowest score that a name may have where all other fields agree.
    total = name_weight + sum(weights.values())
    lowest = max(0, min_percent * total - 100 * sum(weights.values()))
    allowed = percent * (100 * name_weight - lowest) // (100 * name_weight)
    alike = relatively_similar(names(source), names(target), allowed)

    def side(df: DataFrame, value: str, mark: str) -> DataFrame:
        return df.select(F.col("id").alias(mark), F.explode(F.array_distinct("name")).alias(value), *[F.col(f).alias(f"{mark}_{f}") for f in weights])

    pairs = alike.join(side(source, "v1", "source"), "v1").join(side(target, "v2", "target"), "v2")
    # Scores are counted in parts of percent * length, so that limits are exact.
    unit = F.lit(percent) * F.col("length")
    name_score = unit - 100 * F.col("d")
    gained, possible = name_weight * name_score, F.lit(name_weight)
    for field, weight in weights.items():
        a, b = F.col(f"source_{field}"), F.col(f"target_{field}")
        there = (F.size(a) > 0) & (F.size(b) > 0)
        gained = gained + F.when(there & F.arrays_overlap(a, b), weight * unit).otherwise(0)
        possible = possible + F.when(there, weight).otherwise(0)
    good = pairs.where((name_score > 0) & (100 * gained >= min_percent * possible * unit))
    return good.groupBy("source", "target").agg(F.max(gained / (possible * unit)).alias("confidence"))


def similarity_links(left: DataFrame, right: DataFrame, k: int, best: int | None = None) -> DataFrame:
    """Best distance per record pair: `(id1, id2, d)` over `left (id, value)` and `right (id, value)`.

    Records may carry several values; the best (smallest) distance of any
    pair of their values counts.  Records with more than one value bring all of
    them along, so that each row can tell whether it is the best of its pair:
    links, which may be many times the records, are never shuffled.

    With `best`, only links that cannot be among the first `best` of their
    `id1`, by distance and `id2`, may be left out.
    """

    def side(df: DataFrame, mark: str) -> DataFrame:
        values = F.sort_array(F.collect_set("value"))
        records = df.groupBy(F.col("id").alias(f"id{mark}")).agg(values.alias("all"))
        return records.select(f"id{mark}", F.when(F.size("all") > 1, F.col("all")).alias(f"all{mark}"), F.explode("all").alias(f"v{mark}"))

    l, r = side(left, "1"), side(right, "2")
    if best is not None:
        # Of records with an equal value, those after the first `best` come after these in every list.
        r = r.withColumn("n", F.row_number().over(Window.partitionBy("v2").orderBy("id2"))).where(F.col("n") <= best).drop("n")
    joined = similar_values(left, right, k).join(l, "v1").join(r, "v2")
    values1, values2 = (F.coalesce(F.col(f"all{m}"), F.array(f"v{m}")) for m in "12")
    pairs = F.flatten(F.transform(values1, lambda a: F.transform(
        values2, lambda b: F.struct(F.levenshtein(a, b).alias("d"), a.alias("v1"), b.alias("v2")))))
    first = F.col("all1").isNull() & F.col("all2").isNull() | (F.array_min(pairs) == F.struct("d", "v1", "v2"))
    return joined.where(first).select("id1", "id2", "d")


def top_links(links: DataFrame, limit: int = 100, min_confidence: float = 0.75) -> DataFrame:
    """The best `limit` links per source with confidence at least `min_confidence`, ranked from 1.

    Ties on confidence go to the smaller target.  The rank filter becomes a
    per-task group limit before the shuffle, so a source with very many
    candidate targets sends at most `limit` rows per task.
    """
    w = Window.partitionBy("source").orderBy(F.desc("confidence"), "target")
    return (
        links.where(F.col("confidence") >= min_confidence)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
    )


def resolve_records(records: DataFrame, links: DataFrame, record_col: str = "record") -> DataFrame:
    """`(record, component)`: linked records share the smallest record id of their component."""
    comps = connected_components(links, "id1", "id2")
    return label_nodes(records.select(record_col).distinct(), record_col, comps)


def fold_by_key(records: DataFrame) -> DataFrame:
    """Fold ranked files into entities linked by equal keys.

    `records` holds `(group, record, rank, key)`: within each `group` (an
    aggregator), files are folded in `rank` order and each record links to
    every record of earlier-ranked files with an equal key; records of one
    file never link directly.  Every such link lands in the component of the
    key's first record (lowest rank, then record id), so one edge per record
    to that anchor gives the same components with linear edges.  Returns
    `(group, record, entity)`, the entity being the member of lowest
    (rank, record id).
    """
    node = F.concat_ws("\t", F.col("group").cast("string"), F.col("record"))
    keyed = records.where(F.col("key").isNotNull())
    per_key = keyed.groupBy("group", "key").agg(
        F.min(F.struct("rank", "record")).alias("anchor"),
        F.count_distinct("rank").alias("files"),
    )
    edges = (
        keyed.join(per_key.where(F.col("files") > 1), ["group", "key"])
        .where(F.col("record") != F.col("anchor.record"))
        .select(node.alias("a"), F.concat_ws("\t", F.col("group").cast("string"), F.col("anchor.record")).alias("b"))
    )
    comps = connected_components(edges, "a", "b")
    nodes = records.select("group", "record", "rank", node.alias("node"))
    labelled = label_nodes(nodes, "node", comps)
    best = labelled.groupBy("group", "component").agg(F.min(F.struct("rank", "record")).alias("first"))
    return labelled.join(best, ["group", "component"]).select(
        "group", "record", F.col("first.record").alias("entity")
    ).distinct()


def merge_report(members: DataFrame, records: DataFrame) -> DataFrame:
    """What each member file adds when those that are due are merged one after the other.

    `members` holds `(group, file_id, rank, due)`, `records` `(group, file_id,
    record, key)`.  The master of a group starts with all members that are not due;
    the others follow by rank.  Returns `(group, file_id, due, records,
    matched)`, `matched` being the records of a merged file whose key the
    master held before it.  A key is there from its first file on, so the first
    rank of each key replaces the loop; files are reduced to counts per key,
    so a very common key has one row per file.
    """
    keys = records.groupBy("group", "file_id", "key").agg(F.count_distinct("record").alias("n"))
    order = F.when(F.col("due"), F.col("rank")).otherwise(0)
    held = members.withColumn("order", order).join(keys, ["group", "file_id"], "left")
    first = held.where(F.col("key").isNotNull()).groupBy("group", "key").agg(F.min("order").alias("first"))
    known = held.join(first, ["group", "key"], "left").withColumn("known", F.col("due") & (F.col("first") < F.col("order")))
    return known.groupBy("group", "file_id", "due").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("matched")
    )
