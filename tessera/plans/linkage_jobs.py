"""Linkage jobs: similarity links between place records, ranked links, aggregator folding, feed merging.

The link rule compares place names (trimmed, lower-cased) by Levenshtein
distance over Unicode code points with threshold 4 and minimum confidence
0.75, so confidence is `1 - d/4` and only `d <= 1` passes.  Entities are
connected components of the links.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graphs as gr
from tessera.operators import linkage as lk
from tessera.operators.catalog import changed_items
from tessera.operators.entities import graph_files
from tessera.session import new_output_dir, read_table, staged
from tessera.vocab import DEFAULT, OWL_SAME_AS

N = DEFAULT
NAME_THRESHOLD = 4.0
MIN_CONFIDENCE = 0.75
# The largest distance that still reaches the minimum confidence.
MAX_DISTANCE = int(NAME_THRESHOLD * (1 - MIN_CONFIDENCE))


def place_names(quads: DataFrame) -> DataFrame:
    """`(g, s, value)`: trimmed, lower-cased names of the places of the mapped graphs."""
    names = quads.where(F.col("p") == N.o("name")).select("g", "s", F.lower(F.trim("o")).alias("value"))
    return gr.places(quads).join(names, ["g", "s"]).distinct()


def place_links(quads: DataFrame, source_graphs, best: int | None = None) -> DataFrame:
    """`(source, target, confidence)` from records of graphs matching `source_graphs` to all other mapped records.

    With `best`, links that cannot be among the first `best` of their source may be left out.
    """
    recs = place_names(quads)
    src = recs.where(source_graphs).select(F.col("s").alias("id"), "value")
    tgt = recs.where(~source_graphs).select(F.col("s").alias("id"), "value")
    links = lk.similarity_links(src, tgt, MAX_DISTANCE, best)
    conf = F.lit(1.0) - F.col("d") / F.lit(NAME_THRESHOLD)
    return links.select(F.col("id1").alias("source"), F.col("id2").alias("target"), conf.alias("confidence")).where(
        F.col("confidence") >= MIN_CONFIDENCE
    )


def _source_graphs():
    return F.col("g").rlike("[0-7]$")


def iri_quads(df: DataFrame, graph: str, subject: str, predicate: str, object: str) -> DataFrame:
    """One quad of `graph` per row of `df`, from the IRI columns `subject` and `object`."""
    none = F.lit(None).cast("string")
    return df.select(
        F.lit(graph).alias("g"), F.col(subject).alias("s"), F.lit(predicate).alias("p"), F.col(object).alias("o"),
        F.lit("iri").alias("o_kind"), none.alias("datatype"), none.alias("lang"),
    )


def link_place_records(spark: SparkSession, tables_dir: str, write: bool = True, store_path: str | None = None) -> DataFrame:
    """sameAs links from places of graphs ending 0-7 to places of the other mapped graphs, by name.

    When writing, the links become the link graph of the store at
    `store_path` (a new store under the shared folder when None).
    """
    links = place_links(read_table(spark, tables_dir, "quads"), _source_graphs())
    if write:
        links = staged(links, "link_place_records")
        gr.write_store(iri_quads(links, N.links, "source", OWL_SAME_AS, "target"), store_path or new_output_dir(spark, "link_place_records"))
    return links


def link_places_by_fields(spark: SparkSession, tables_dir: str, write: bool = True, store_path: str | None = None) -> DataFrame:
    """sameAs links from places of graphs ending 0-7 to those of the other mapped graphs, by name, category and region.

    Names weigh twice as much as each of the others.  Writing is as in `link_place_records`.
    """
    quads = read_table(spark, tables_dir, "quads")
    value = {"name": F.lower(F.trim("o")), "category": F.col("o"), "isInNUTS": F.col("o")}
    fields = quads.where(F.col("p").isin([N.o(f) for f in value])).groupBy("g", "s").agg(
        *[F.collect_set(F.when((F.col("p") == N.o(f)) & (v != ""), v)).alias(f) for f, v in value.items()]
    )
    records = gr.places(quads).join(fields, ["g", "s"]).withColumnRenamed("s", "id")
    links = lk.weighted_links(records.where(_source_graphs()), records.where(~_source_graphs()), {"category": 1, "isInNUTS": 1})
    if write:
        links = staged(links, "link_places_by_fields")
        gr.write_store(iri_quads(links, N.links, "source", OWL_SAME_AS, "target"), store_path or new_output_dir(spark, "link_places_by_fields"))
    return links


def top_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 100 links per source record with confidence at least 0.75."""
    links = place_links(read_table(spark, tables_dir, "quads"), _source_graphs(), best=100)
    return lk.top_links(links, 100, MIN_CONFIDENCE).select("source", "target", "confidence", "rank")


def file_places(files: DataFrame, quads: DataFrame) -> DataFrame:
    """`(file_id, record, key)`: the places of files `(file_id, g)`; the key is the smallest trimmed, lower-cased name."""
    keys = place_names(quads).groupBy("g", "s").agg(F.min("value").alias("key"))
    places = gr.places(quads).join(keys, ["g", "s"], "left")
    return files.join(places, "g").select("file_id", F.col("s").alias("record"), "key")


def merge_order(memberships: DataFrame) -> DataFrame:
    """`(group, file_id, rank)`: each aggregator's member files by first success (never merged last), then file id."""
    w = Window.partitionBy("aggregator_id").orderBy(F.col("first_success").asc_nulls_last(), "file_id")
    m = memberships.select("aggregator_id", "file_id", "first_success").distinct()
    return m.select(F.col("aggregator_id").alias("group"), "file_id", F.row_number().over(w).alias("rank"))


def aggregate_places(spark: SparkSession, tables_dir: str, write: bool = True, now: dt.datetime | None = None,
                     out: str | None = None, previous: str | None = None) -> DataFrame:
    """Fold each aggregator's member files, oldest first, into merged place entities.

    When writing, the folder `out` (a new one when None) gets the
    entity-to-record edges as the master graph, the members' places, and the
    memberships with the first and last success of each merged member.

    With `previous`, the `out` of an earlier run, members whose dataset has not
    run successfully since that merge are skipped: their places and stamps are
    taken from there, and only the graphs of the others are read.
    """
    memberships, files, datasets, quads = (
        read_table(spark, tables_dir, t) for t in ("memberships", "archive_files", "datasets", "quads")
    )
    found = graph_files(files, datasets).select("file_id", "g").distinct()
    pairs = ["aggregator_id", "file_id"]
    if previous:
        stamps = spark.read.parquet(f"{previous}/memberships")
        memberships = stamps.unionByName(memberships.join(stamps, pairs, "left_anti").select(stamps.columns))
        due = changed_items(memberships, files, read_table(spark, tables_dir, "runs")).select(*pairs).distinct()
        changed = due.select("file_id").distinct()
        unchanged = spark.read.parquet(f"{previous}/places").join(changed, "file_id", "left_anti")
        places = unchanged.unionByName(file_places(found.join(changed, "file_id", "left_semi"), quads))
    else:
        due = memberships.select(*pairs).distinct()
        places = file_places(found.join(due, "file_id", "left_semi"), quads)
    if write:
        out = out or new_output_dir(spark, "aggregate_places")
        places.write.parquet(f"{out}/places")
        places = spark.read.parquet(f"{out}/places")
    records = merge_order(memberships).join(places, "file_id").select("group", "record", "rank", "key")
    entities = lk.fold_by_key(records).select(F.col("group").alias("aggregator_id"), "record", "entity")
    if write:
        entities = staged(entities, "aggregate_places")
        gr.write_store(iri_quads(entities.select("entity", "record").distinct(), N.graph + "master", "entity", N.o("bristle"), "record"), f"{out}/master")
        merged = due.join(found, "file_id", "left_semi").withColumn("stamp", F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        memberships.select(*pairs, "first_success", "last_success").distinct().join(merged, pairs, "left").select(
            *pairs,
            F.coalesce("first_success", "stamp").alias("first_success"),
            F.coalesce("stamp", "last_success").alias("last_success"),
        ).write.parquet(f"{out}/memberships")
    return entities


def merge_changed_members(spark: SparkSession, tables_dir: str, write: bool = True, now: dt.datetime | None = None,
                          out: str | None = None, previous: str | None = None) -> DataFrame:
    """Merge only new or changed member files into each aggregator's master, and report what each one added.

    When writing, the folder `out` (a new one when None) gets the records of
    every master and the memberships with new stamps for merged members.  With
    `previous`, the `out` of an earlier run, its stamps decide what is due, and
    skipped members keep their records from there.
    """
    memberships, files, datasets, runs, quads = (
        read_table(spark, tables_dir, t) for t in ("memberships", "archive_files", "datasets", "runs", "quads")
    )
    pairs = ["aggregator_id", "file_id"]
    if previous:
        stamps = spark.read.parquet(f"{previous}/memberships")
        memberships = stamps.unionByName(memberships.join(stamps, pairs, "left_anti").select(stamps.columns))
    due = changed_items(memberships, files, runs).select(*pairs, F.lit(True).alias("due")).distinct()
    members = merge_order(memberships).withColumnRenamed("group", "aggregator_id").join(due, pairs, "left").fillna(False, ["due"])
    members = staged(members, "merge_changed_members") if write else members
    found = graph_files(files, datasets).select("file_id", "g").distinct()
    master = members.join(file_places(found, quads), "file_id").select(*pairs, "rank", "due", "record", "key").distinct()
    if previous:
        kept = spark.read.parquet(f"{previous}/master").join(members.where(~F.col("due")), pairs)
        master = master.where("due").unionByName(kept.select(master.columns))
    if write:
        out = out or new_output_dir(spark, "merge_changed_members")
        master.select(*pairs, "rank", "due", "record", "key").write.parquet(f"{out}/merged")
        master = spark.read.parquet(f"{out}/merged")
        master.select(*pairs, "record", "key").write.parquet(f"{out}/master")
        stamp = F.when(F.col("due"), F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        memberships.select(*pairs, "first_success", "last_success").distinct().join(members.select(*pairs, "due"), pairs).select(
            *pairs, F.coalesce("first_success", stamp).alias("first_success"), F.coalesce(stamp, "last_success").alias("last_success")
        ).write.parquet(f"{out}/memberships")
    report = lk.merge_report(*[df.withColumnRenamed("aggregator_id", "group") for df in (members, master)])
    action = F.when(F.col("due"), "merged").otherwise("skipped")
    return report.select(F.col("group").alias("aggregator_id"), "file_id", action.alias("action"), "records", "matched")


def merge_feeds(records: DataFrame, max_distance: int = 1) -> DataFrame:
    """Merge overlapping feeds into one row per real-world entity.

    `records` holds `(record, feed, public, rank, key, name)`: a record of a
    feed (newer feeds have higher `rank`) with the real-world `key` it
    describes.  Records of different feeds whose names are within
    `max_distance` link, transitively.  Per entity: the smallest key, the
    name of the newest feed holding it, and the sorted public feeds.
    """
    named = records.select(F.col("record").alias("id"), F.col("name").alias("value"))
    links = lk.similarity_links(named, named, max_distance)
    feeds = records.select("record", "feed")
    cross = (
        links.join(feeds.withColumnRenamed("record", "id1").withColumnRenamed("feed", "f1"), "id1")
        .join(feeds.withColumnRenamed("record", "id2").withColumnRenamed("feed", "f2"), "id2")
        .where(F.col("f1") != F.col("f2"))
        .select("id1", "id2")
    )
    comps = lk.resolve_records(records, cross)
    entities = records.join(comps, "record")
    return entities.groupBy("component").agg(
        F.min("key").alias("entity_id"),
        F.max_by("name", "rank").alias("name"),
        F.sort_array(F.collect_set(F.when(F.col("public"), F.col("feed")))).alias("sources"),
    ).select("entity_id", "name", "sources")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables stating what each job returns.

_PLACES = f"""places AS (
  SELECT DISTINCT g, s FROM quads
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = '{N.place_class}' AND starts_with(g, '{N.mapped}'))"""

_WITHIN_ONE = """(a = b OR (abs(length(a) - length(b)) <= 1 AND (
  (length(a) = length(b) AND len(list_filter(range(1, length(a) + 1), lambda i: substring(a, i, 1) <> substring(b, i, 1))) = 1)
  OR (length(a) = length(b) + 1 AND list_bool_or(list_transform(range(1, length(a) + 1), lambda i: substring(a, 1, i - 1) || substring(a, i + 1) = b)))
  OR (length(b) = length(a) + 1 AND list_bool_or(list_transform(range(1, length(b) + 1), lambda i: substring(b, 1, i - 1) || substring(b, i + 1) = a))))))"""

_LINKS = f"""{_PLACES},
recs AS (SELECT DISTINCT places.g, places.s, lower(trim(q.o)) AS v
         FROM places JOIN quads q ON q.g = places.g AND q.s = places.s AND q.p = '{N.o("name")}'),
src AS (SELECT DISTINCT s, v FROM recs WHERE regexp_matches(g, '[0-7]$')),
tgt AS (SELECT DISTINCT s, v FROM recs WHERE NOT regexp_matches(g, '[0-7]$')),
pairs AS (SELECT a, b, CASE WHEN a = b THEN 0 ELSE 1 END AS d
          FROM (SELECT DISTINCT v AS a FROM src) x, (SELECT DISTINCT v AS b FROM tgt) y WHERE {_WITHIN_ONE}),
links AS (SELECT src.s AS source, tgt.s AS target, max(1 - d / 4) AS confidence
          FROM pairs JOIN src ON src.v = pairs.a JOIN tgt ON tgt.v = pairs.b GROUP BY ALL)"""

LINK_PLACE_RECORDS_SQL = f"""WITH {_LINKS} SELECT source, target, confidence FROM links"""

TOP_LINKS_SQL = f"""WITH {_LINKS} SELECT * FROM (
  SELECT source, target, confidence,
         CAST(row_number() OVER (PARTITION BY source ORDER BY confidence DESC, target) AS INTEGER) AS rank
  FROM links WHERE confidence >= 0.75) WHERE rank <= 100"""

AGGREGATE_PLACES_SQL = f"""WITH RECURSIVE {_PLACES},
m AS (SELECT DISTINCT aggregator_id, file_id, first_success FROM memberships),
ranked AS (SELECT aggregator_id, file_id,
                  row_number() OVER (PARTITION BY aggregator_id ORDER BY first_success NULLS LAST, file_id) AS rank FROM m),
files AS (SELECT a.file_id, '{N.mapped}' || md5(CAST(d.publisher_id AS VARCHAR) || '-' || CAST(d.dataset_id AS VARCHAR) || '-' || a.file_target) AS g
          FROM archive_files a JOIN datasets d USING (dataset_id)),
recs AS (SELECT r.aggregator_id AS agg, p.s AS record, r.rank,
                (SELECT min(lower(trim(q.o))) FROM quads q WHERE q.g = p.g AND q.s = p.s AND q.p = '{N.o("name")}') AS key
         FROM ranked r JOIN files f USING (file_id) JOIN places p ON p.g = f.g),
links AS (SELECT DISTINCT a.agg, a.record AS x, b.record AS y FROM recs a JOIN recs b
          ON a.agg = b.agg AND a.key = b.key AND b.rank < a.rank),
edges AS (SELECT agg, x, y FROM links UNION SELECT agg, y, x FROM links),
reach(agg, n, m) AS (SELECT agg, record, record FROM recs
                     UNION SELECT r.agg, r.n, e.y FROM reach r JOIN edges e ON e.agg = r.agg AND e.x = r.m),
mr AS (SELECT agg, record, min(rank) AS rank FROM recs GROUP BY ALL)
SELECT r.agg AS aggregator_id, r.n AS record, min(struct_pack(rk := mr.rank, m := r.m)).m AS entity
FROM reach r JOIN mr ON mr.agg = r.agg AND mr.record = r.m GROUP BY r.agg, r.n"""


MERGE_CHANGED_MEMBERS_SQL = f"""WITH {_PLACES},
last_ok AS (SELECT object_id AS dataset_id, max(created) AS t FROM runs WHERE kind = 'dataset' AND status = 'success' GROUP BY ALL),
m AS (SELECT DISTINCT m.aggregator_id, m.file_id, m.first_success, coalesce(m.last_success IS NULL OR l.t > m.last_success, false) AS due
      FROM memberships m LEFT JOIN archive_files f USING (file_id) LEFT JOIN last_ok l USING (dataset_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aggregator_id ORDER BY first_success NULLS LAST, file_id) AS rank FROM m),
files AS (SELECT a.file_id, '{N.mapped}' || md5(CAST(d.publisher_id AS VARCHAR) || '-' || CAST(d.dataset_id AS VARCHAR) || '-' || a.file_target) AS g
          FROM archive_files a JOIN datasets d USING (dataset_id)),
recs AS (SELECT DISTINCT f.file_id, p.s AS record,
           (SELECT min(lower(trim(q.o))) FROM quads q WHERE q.g = p.g AND q.s = p.s AND q.p = '{N.o("name")}') AS key
         FROM files f JOIN places p USING (g)),
held AS (SELECT r.*, recs.record, recs.key FROM ranked r LEFT JOIN recs USING (file_id))
SELECT aggregator_id, file_id, CASE WHEN due THEN 'merged' ELSE 'skipped' END AS action, count(record) AS records,
  count(CASE WHEN due AND EXISTS (SELECT 1 FROM held o WHERE o.aggregator_id = h.aggregator_id AND o.key = h.key
                                  AND (NOT o.due OR o.rank < h.rank)) THEN 1 END) AS matched
FROM held h GROUP BY aggregator_id, file_id, due"""
