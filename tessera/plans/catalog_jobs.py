"""Jobs over the catalog: run-log reports, change detection, validation, naming and lineage.

Each job takes `(spark, tables_dir)`, reads the tables it needs and returns a
DataFrame.  Jobs that also publish (accepted catalog rows, the metadata
graph) write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import ids
from tessera.operators import catalog as cat
from tessera.operators import graphs as gr
from tessera.session import new_output_dir, read_table, staged
from tessera.vocab import DEFAULT, RDF_TYPE

N = DEFAULT
UTC = dt.timezone.utc


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member files never merged, or whose dataset ran successfully after the last merge."""
    memberships, files, runs = _t(spark, tables_dir, "memberships", "archive_files", "runs")
    return cat.changed_items(memberships, files, runs)


def stale_datasets(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2015, 12, 1, tzinfo=UTC),
                   age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Datasets with no run at or after `as_of - age`, with their latest run."""
    datasets, runs = _t(spark, tables_dir, "datasets", "runs")
    return cat.stale_datasets(datasets, runs, as_of, age)


def plan_refresh_work(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC),
                      age: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Work list: datasets due for refetch (`fetch`) and member files due for merging (`merge`)."""
    datasets, runs, memberships, files = _t(spark, tables_dir, "datasets", "runs", "memberships", "archive_files")
    fetch = cat.stale_datasets(datasets, runs, as_of, age).select(
        F.lit("fetch").alias("kind"), F.col("dataset_id").alias("object_id"), F.lit(None).cast("bigint").alias("aggregator_id")
    )
    merge = cat.changed_items(memberships, files, runs).select(
        F.lit("merge").alias("kind"), F.col("file_id").alias("object_id"), "aggregator_id"
    )
    return fetch.unionByName(merge)


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher: whether all its files have recipes and aggregator membership."""
    return cat.source_coverage(*_t(spark, tables_dir, "publishers", "datasets", "archive_files", "memberships"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher: processed and failed dataset counts from the run log."""
    runs, datasets = _t(spark, tables_dir, "runs", "datasets")
    return cat.run_summary(runs, datasets).select("publisher_id", "processed", "failed", "runs")


def rule_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: no recipe, valid recipe, stale recipe, or exempt (hash-keyed source)."""
    return cat.rule_status(*_t(spark, tables_dir, "archive_files", "recipes", "datasets", "publishers"))


def latest_runs_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five runs per logged object."""
    return cat.latest_runs(read_table(spark, tables_dir, "runs"), 5)


def recent_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten runs overall that are neither successful nor running."""
    return cat.recent_failed_runs(read_table(spark, tables_dir, "runs"), 10)


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation violation per dataset."""
    return cat.validate_catalog(read_table(spark, tables_dir, "datasets"))


def import_catalog_records(spark: SparkSession, tables_dir: str, write: bool = True,
                           catalog_path: str | None = None) -> DataFrame:
    """Validated catalog rows with split tags; rejected rows keep their values and carry the error.

    When writing, the import replaces what the catalog at `catalog_path` (a
    new one when None) holds of each publisher in it, also where none of its
    rows is valid any more; other publishers keep theirs.  `catalog_datasets`
    and `quarantined_records` read the two kinds of rows back.  Totals per
    publisher of the last import go to a report table.
    """
    records = cat.import_catalog_records(read_table(spark, tables_dir, "datasets"))
    if write:
        catalog = catalog_path or new_output_dir(spark, "import_catalog_records")
        records = staged(records, "import_catalog_records")
        (records.hint("rebalance", "publisher_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("publisher_id").parquet(f"{catalog}/records"))
        cat.import_report(records).write.mode("overwrite").parquet(f"{catalog}/report")
    return records


def catalog_datasets(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The accepted datasets of a catalog written by `import_catalog_records`."""
    return spark.read.parquet(f"{catalog_path}/records").where(F.col("error").isNull()).drop("error")


def quarantined_records(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The rejected rows of a catalog, each with its error."""
    return spark.read.parquet(f"{catalog_path}/records").where(F.col("error").isNotNull())


def build_package_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable package records with sanitised names and tags plus resource links."""
    return cat.build_package_records(*_t(spark, tables_dir, "datasets", "archive_files", "publishers"))


def file_types_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File type and MIME type of each dataset's download URL."""
    return cat.file_types_by_url(read_table(spark, tables_dir, "datasets"))


def route_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of each fetched file and the stages it needs."""
    return cat.route_files(read_table(spark, tables_dir, "archive_files"))


def resolve_download_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, content type and size of each fetched file from its response headers."""
    return cat.resolve_download_names(read_table(spark, tables_dir, "archive_files"))


def mint_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table id, item IRI, graph names and path-safe key of every archive file whose dataset exists."""
    files, datasets = _t(spark, tables_dir, "archive_files", "datasets")
    f = files.join(datasets.select("dataset_id", "publisher_id"), "dataset_id")
    tid = ids.table_id("publisher_id", "dataset_id", "file_target")
    return f.select(
        "file_id",
        tid.alias("table_id"),
        ids.item_iri("publisher_id", "dataset_id", "file_id").alias("item_iri"),
        ids.raw_graph(tid).alias("raw_graph"),
        ids.mapped_graph(tid).alias("mapped_graph"),
        ids.path_key("file_target").alias("path_key"),
    )


def search_recipe_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored recipe step with position, operation and column; steps with an operation."""
    return cat.search_rule_steps(read_table(spark, tables_dir, "recipes"), F.col("op").isNotNull())


def extract_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate names from reconciliation steps matched to ids under the resource namespace."""
    return cat.extract_aliases(read_table(spark, tables_dir, "recipes"), N.resource)


def diff_locality_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled town names of the recipes against the locality literals of the graphs."""
    recipes, quads = _t(spark, tables_dir, "recipes", "quads")
    left = cat.recipe_steps(recipes).where(F.col("op") == cat.RECON_OP).select(F.trim("match_name").alias("term"))
    right = quads.where(F.col("p") == N.o("locality")).select(F.trim("o").alias("term"))
    return cat.diff_vocabularies(left, right)


# Catalog fields published in the metadata graph; nothing else (never API keys).
PUBLISHER_FIELDS = ["name", "description", "is_public"]
DATASET_FIELDS = ["url", "download", "name", "curator", "license", "description", "encoding", "projection"]
FILE_FIELDS = ["file_target", "file_hash", "url"]


def _literal_triples(df: DataFrame, subject: str, fields: list[str]) -> DataFrame:
    """One `(s, p, o)` per non-NULL allowed field, `p` the ontology term of the field."""
    long = df.select(
        F.col(subject).alias("s"),
        F.explode(F.array(*[F.struct(F.lit(N.o(f)).alias("p"), F.col(f).cast("string").alias("o")) for f in fields])).alias("t"),
    )
    return long.select("s", "t.p", "t.o").where(F.col("o").isNotNull())


def metadata_quads(publishers: DataFrame, datasets: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Lineage graph of the catalog: class, parent link and allowed fields of every object."""
    pubs = publishers.select(ids.publisher_iri("publisher_id").alias("iri"), *PUBLISHER_FIELDS)
    ds = datasets.select(
        ids.dataset_iri("publisher_id", "dataset_id").alias("iri"),
        ids.publisher_iri("publisher_id").alias("parent"),
        *DATASET_FIELDS,
    )
    fl = archive_files.join(datasets.select("dataset_id", "publisher_id"), "dataset_id").select(
        ids.item_iri("publisher_id", "dataset_id", "file_id").alias("iri"),
        ids.dataset_iri("publisher_id", "dataset_id").alias("parent"),
        *FILE_FIELDS,
    )

    def iri_triples(df: DataFrame, cls: str, parent_p: str | None) -> DataFrame:
        out = df.select(F.col("iri").alias("s"), F.lit(RDF_TYPE).alias("p"), F.lit(N.o(cls)).alias("o"))
        if parent_p:
            out = out.unionByName(df.select(F.col("iri").alias("s"), F.lit(N.o(parent_p)).alias("p"), F.col("parent").alias("o")))
        return out.withColumn("o_kind", F.lit("iri"))

    iris = iri_triples(pubs, "Source", None).unionByName(iri_triples(ds, "Dataset", "source")).unionByName(
        iri_triples(fl, "ArchiveItem", "dataset")
    )
    lits = (
        _literal_triples(pubs, "iri", PUBLISHER_FIELDS)
        .unionByName(_literal_triples(ds, "iri", DATASET_FIELDS))
        .unionByName(_literal_triples(fl, "iri", FILE_FIELDS))
        .withColumn("o_kind", F.lit("literal"))
    )
    return (
        iris.unionByName(lits)
        .select(
            F.lit(N.meta).alias("g"), "s", "p", "o", "o_kind",
            F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang"),
        )
        .distinct()
    )


def refresh_metadata_graph(spark: SparkSession, tables_dir: str, write: bool = True,
                           store_path: str | None = None) -> DataFrame:
    """Publish the catalog lineage as the metadata graph.

    When writing, it replaces the metadata graph of the store at `store_path`
    (a new store under the shared folder when None).
    """
    quads = metadata_quads(*_t(spark, tables_dir, "publishers", "datasets", "archive_files"))
    if write:
        return gr.replace_in_store(quads, store_path or new_output_dir(spark, "refresh_metadata_graph"))
    return quads


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables stating what each job returns.

CHANGED_ITEMS_SQL = """WITH last_ok AS (
  SELECT object_id AS dataset_id, max(created) AS last_run FROM runs
  WHERE kind = 'dataset' AND status = 'success' GROUP BY object_id),
m AS (SELECT DISTINCT aggregator_id, file_id, last_success FROM memberships)
SELECT m.aggregator_id, m.file_id, m.last_success, l.last_run
FROM m LEFT JOIN archive_files f USING (file_id) LEFT JOIN last_ok l ON l.dataset_id = f.dataset_id
WHERE m.last_success IS NULL OR EXISTS (
  SELECT 1 FROM runs r WHERE r.kind = 'dataset' AND r.status = 'success' AND r.object_id = f.dataset_id
  AND r.created > m.last_success)"""

STALE_DATASETS_SQL = """SELECT d.dataset_id, (SELECT max(created) FROM runs r WHERE r.kind = 'dataset' AND r.object_id = d.dataset_id) AS last_run
FROM datasets d
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.kind = 'dataset' AND r.object_id = d.dataset_id
                  AND r.created >= TIMESTAMPTZ '2015-12-01 00:00:00+00' - INTERVAL 7 DAY)"""

PLAN_REFRESH_WORK_SQL = """SELECT 'fetch' AS kind, d.dataset_id AS object_id, NULL::BIGINT AS aggregator_id FROM datasets d
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.kind = 'dataset' AND r.object_id = d.dataset_id
                  AND r.created >= TIMESTAMPTZ '2016-01-01 00:00:00+00' - INTERVAL 30 DAY)
UNION ALL
SELECT DISTINCT 'merge', m.file_id, m.aggregator_id FROM memberships m LEFT JOIN archive_files f USING (file_id)
WHERE m.last_success IS NULL OR EXISTS (
  SELECT 1 FROM runs r WHERE r.kind = 'dataset' AND r.status = 'success' AND r.object_id = f.dataset_id
  AND r.created > m.last_success)"""

SOURCE_COVERAGE_SQL = """WITH f AS (
  SELECT d.publisher_id, a.file_id, a.rule_id,
         EXISTS (SELECT 1 FROM memberships m WHERE m.file_id = a.file_id) AS member
  FROM archive_files a JOIN datasets d USING (dataset_id))
SELECT p.publisher_id,
  CAST(CASE WHEN count(f.file_id) = 0 THEN 0 WHEN bool_or(f.rule_id IS NULL) THEN -1 ELSE 1 END AS INTEGER) AS rules,
  CAST(CASE WHEN count(f.file_id) = 0 THEN 0 WHEN bool_or(NOT f.member) THEN -1 ELSE 1 END AS INTEGER) AS aggregators
FROM publishers p LEFT JOIN f USING (publisher_id) GROUP BY p.publisher_id"""

RUN_SUMMARY_SQL = """SELECT d.publisher_id, count(DISTINCT d.dataset_id) AS processed,
  count(DISTINCT d.dataset_id) FILTER (WHERE r.status IN ('fail', 'invalid')) AS failed, count(*) AS runs
FROM runs r JOIN datasets d ON d.dataset_id = r.object_id WHERE r.kind = 'dataset' GROUP BY d.publisher_id"""

RULE_STATUS_SQL = """SELECT a.file_id, a.rule_id,
  CASE WHEN p.hash_field IS NOT NULL THEN 'exempt' WHEN r.rule_id IS NULL THEN 'none'
       WHEN r.file_hash = a.file_hash THEN 'valid' ELSE 'stale' END AS status
FROM archive_files a LEFT JOIN datasets d USING (dataset_id) LEFT JOIN publishers p USING (publisher_id)
LEFT JOIN recipes r ON r.rule_id = a.rule_id"""

LATEST_RUNS_PER_OBJECT_SQL = """SELECT * FROM (
  SELECT kind, object_id, run_id, status, created,
         CAST(row_number() OVER (PARTITION BY kind, object_id ORDER BY created DESC, run_id DESC) AS INTEGER) AS rank
  FROM runs) WHERE rank <= 5"""

RECENT_FAILED_RUNS_SQL = """SELECT run_id, kind, object_id, status, created, error,
  CAST(row_number() OVER (ORDER BY created DESC, run_id DESC) AS INTEGER) AS rank
FROM runs WHERE status NOT IN ('success', 'running') ORDER BY created DESC, run_id DESC LIMIT 10"""

_BBOX_NUMS = "list_transform(string_split(bbox, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE))"
_BBOX_RANGE = (f"abs({_BBOX_NUMS}[1]) <= 180 AND abs({_BBOX_NUMS}[2]) <= 90 AND "
               f"abs({_BBOX_NUMS}[3]) <= 180 AND abs({_BBOX_NUMS}[4]) <= 90")

VALIDATE_CATALOG_SQL = f"""SELECT dataset_id, v AS violations FROM (
  SELECT dataset_id, list_sort(list_filter([
    CASE WHEN bbox IS NULL THEN NULL
         WHEN len(string_split(bbox, ',')) <> 4 THEN 'bbox_parts'
         WHEN list_count({_BBOX_NUMS}) <> 4 THEN 'bbox_number'
         WHEN NOT ({_BBOX_RANGE}) THEN 'bbox_range' END,
    CASE WHEN other_meta IS NOT NULL AND NOT json_valid(other_meta) THEN 'bad_json' END,
    CASE WHEN url IS NULL OR trim(url) = '' THEN 'no_url' END,
    CASE WHEN download IS NULL OR trim(download) = '' THEN 'no_download' END,
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'no_name' END], lambda x: x IS NOT NULL)) AS v
  FROM datasets) WHERE len(v) > 0"""

IMPORT_CATALOG_RECORDS_SQL = f"""WITH d AS (
  SELECT *, list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> '') AS lst FROM datasets)
SELECT dataset_id, publisher_id, trim(url) AS url, trim(download) AS download, trim(name) AS name,
  trim(curator) AS curator, trim(license) AS license, trim(description) AS description,
  coalesce(list_filter(lst, lambda x, i: list_position(lst, x) = i), []::VARCHAR[]) AS tags,
  CASE WHEN url IS NULL OR trim(url) = '' OR download IS NULL OR trim(download) = '' OR name IS NULL OR trim(name) = '' THEN 'missing_field'
       WHEN NOT (starts_with(trim(url), 'http://') OR starts_with(trim(url), 'https://'))
         OR NOT (starts_with(trim(download), 'http://') OR starts_with(trim(download), 'https://')) THEN 'bad_url'
       WHEN bbox IS NOT NULL AND (len(string_split(bbox, ',')) <> 4 OR list_count({_BBOX_NUMS}) <> 4 OR NOT ({_BBOX_RANGE})) THEN 'bad_bbox'
       WHEN other_meta IS NOT NULL AND (NOT json_valid(other_meta) OR json_type(other_meta) <> 'OBJECT') THEN 'bad_json' END AS error
FROM d"""

BUILD_PACKAGE_RECORDS_SQL = """SELECT d.dataset_id,
  coalesce(substr(regexp_replace(lower(d.name), '[^a-z0-9_-]+', '-', 'g'), 1, 85), 'dataset-' || CAST(d.dataset_id AS VARCHAR)) AS package_name,
  coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(d.tags, ','),
           lambda x: regexp_replace(lower(trim(x)), '[^a-z0-9_-]+', '-', 'g')), lambda x: x <> ''))), []::VARCHAR[]) AS tags,
  d.curator AS author, p.name AS maintainer,
  coalesce((SELECT list_sort(list(a.url)) FROM archive_files a WHERE a.dataset_id = d.dataset_id), []::VARCHAR[]) AS resources
FROM datasets d LEFT JOIN publishers p USING (publisher_id)"""

FILE_TYPES_BY_URL_SQL = """WITH e AS (
  SELECT dataset_id, download,
         regexp_replace(lower(string_split(download, '.')[-1]), '&[^&]*$', '') AS tail FROM datasets),
x AS (SELECT dataset_id, CASE WHEN download IS NOT NULL AND contains(download, '.') AND NOT contains(tail, '%')
                              AND NOT contains(tail, '/') THEN tail END AS ext FROM e)
SELECT dataset_id, ext, CASE ext WHEN 'csv' THEN 'text/csv' WHEN 'zip' THEN 'application/zip'
  WHEN 'xls' THEN 'application/vnd.ms-excel' WHEN 'xlsx' THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
  WHEN 'json' THEN 'application/json' WHEN 'gz' THEN 'application/x-gzip' WHEN '7z' THEN 'application/x-7z-compressed'
  WHEN 'nt' THEN 'application/n-triples' END AS mime FROM x"""

ROUTE_ARCHIVE_FILES_SQL = """WITH n AS (
  SELECT file_id, file_target, string_split(file_target, '/')[-1] AS fname FROM archive_files),
e AS (SELECT file_id, fname, file_target,
             CASE WHEN contains(fname, '.') THEN lower(string_split(fname, '.')[-1]) END AS ext FROM n),
r AS (SELECT file_id, ext,
  CASE WHEN starts_with(fname, '.') OR list_bool_or(list_transform(string_split(file_target, '/'), lambda p: starts_with(p, '__'))) THEN 'unsupported'
       WHEN ext IN ('zip', 'gz', 'bz2', 'tgz') THEN 'archive' WHEN ext = 'shp' THEN 'shapefile'
       WHEN ext IN ('csv', 'tsv', 'xls', 'xlsx') THEN 'table' WHEN ext IN ('nt', 'nq') THEN 'graph' ELSE 'unsupported' END AS route FROM e)
SELECT file_id, ext, route, CASE route WHEN 'archive' THEN ['expand'] WHEN 'shapefile' THEN ['convert', 'load', 'map', 'publish']
  WHEN 'table' THEN ['load', 'map', 'publish'] WHEN 'graph' THEN ['load_graph'] ELSE []::VARCHAR[] END AS stages FROM r"""

RESOLVE_DOWNLOAD_NAMES_SQL = """WITH h AS (
  SELECT file_id, url, content_type, size,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-disposition')[1].value AS disp,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'location')[1].value AS loc,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-length')[1].value AS len
  FROM archive_files)
SELECT file_id,
  coalesce(nullif(regexp_extract(disp, 'filename\\s*=\\s*"?([^";]*)"?', 1), ''),
           CASE WHEN loc IS NOT NULL THEN string_split(string_split(loc, '/')[-1], '?')[1] END,
           string_split(url, '/')[-1]) AS file_name,
  lower(trim(string_split(content_type, ';')[1])) AS content_type,
  CASE WHEN regexp_full_match(len, '[0-9]+') THEN TRY_CAST(len AS BIGINT) ELSE size END AS size
FROM h"""

MINT_ITEM_IDS_SQL = """WITH f AS (
  SELECT a.file_id, a.file_target, d.publisher_id, d.dataset_id,
         md5(CAST(d.publisher_id AS VARCHAR) || '-' || CAST(d.dataset_id AS VARCHAR) || '-' || a.file_target) AS table_id
  FROM archive_files a JOIN datasets d USING (dataset_id))
SELECT file_id, table_id,
  'http://example.org/source-' || publisher_id || '/dataset-' || dataset_id || '/archive-item-' || file_id AS item_iri,
  'http://example.org/graph/raw/' || table_id AS raw_graph, 'http://example.org/graph/mapped/' || table_id AS mapped_graph,
  CASE WHEN length(url_encode(file_target)) > 255 THEN md5(file_target) ELSE url_encode(file_target) END AS path_key
FROM f"""

_STEPS = """SELECT r.rule_id, CAST(s.i - 1 AS INTEGER) AS pos, json_extract(r.history, '$[' || (s.i - 1) || ']') AS step
FROM recipes r, LATERAL (SELECT generate_series AS i FROM generate_series(1, CAST(json_array_length(r.history) AS BIGINT))) s"""

SEARCH_RECIPE_STEPS_SQL = f"""WITH st AS ({_STEPS})
SELECT rule_id, pos, step->>'$.operation.op' AS op,
  coalesce(step->>'$.operation.columnName', step->>'$.operation.baseColumnName') AS "column",
  coalesce(step->>'$.operation.op' = 'rdf-extension/save-rdf-schema', false) AS is_mapping
FROM st WHERE step->>'$.operation.op' IS NOT NULL"""

EXTRACT_ALIASES_SQL = f"""WITH st AS ({_STEPS})
SELECT DISTINCT step->>'$.operation.similarValue' AS "similar", step->>'$.operation.match.id' AS match_id,
  step->>'$.operation.match.name' AS match_name
FROM st WHERE step->>'$.operation.op' = 'core/recon' AND starts_with(step->>'$.operation.match.id', 'http://example.org/resource/')
ORDER BY 1"""

DIFF_LOCALITY_VOCABULARIES_SQL = f"""WITH st AS ({_STEPS}),
l AS (SELECT trim(step->>'$.operation.match.name') AS term, count(*) AS n FROM st
      WHERE step->>'$.operation.op' = 'core/recon' AND step->>'$.operation.match.name' IS NOT NULL GROUP BY 1),
r AS (SELECT trim(o) AS term, count(*) AS n FROM quads WHERE p = 'http://example.org/ontology#locality' GROUP BY 1)
SELECT coalesce(l.term, r.term) AS term, coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count,
  CASE WHEN r.n IS NULL THEN 'left_only' WHEN l.n IS NULL THEN 'right_only' ELSE 'both' END AS status,
  coalesce(l.n, 0) > 1 OR coalesce(r.n, 0) > 1 AS duplicated
FROM l FULL JOIN r ON l.term = r.term"""

REFRESH_METADATA_GRAPH_SQL = """WITH pub AS (SELECT 'http://example.org/source-' || publisher_id AS iri, * FROM publishers),
ds AS (SELECT 'http://example.org/source-' || publisher_id || '/dataset-' || dataset_id AS iri,
              'http://example.org/source-' || publisher_id AS parent, * FROM datasets),
fl AS (SELECT ds.iri || '/archive-item-' || a.file_id AS iri, ds.iri AS parent, a.file_target, a.file_hash, a.url
       FROM archive_files a JOIN ds USING (dataset_id)),
t(s, p, o, o_kind) AS (
  SELECT iri, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://example.org/ontology#Source', 'iri' FROM pub
  UNION ALL SELECT iri, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://example.org/ontology#Dataset', 'iri' FROM ds
  UNION ALL SELECT iri, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://example.org/ontology#ArchiveItem', 'iri' FROM fl
  UNION ALL SELECT iri, 'http://example.org/ontology#source', parent, 'iri' FROM ds
  UNION ALL SELECT iri, 'http://example.org/ontology#dataset', parent, 'iri' FROM fl
  UNION ALL SELECT iri, 'http://example.org/ontology#' || k, v, 'literal' FROM (
    SELECT iri, unnest(['name', 'description', 'is_public']) AS k,
           unnest([name, description, CAST(is_public AS VARCHAR)]) AS v FROM pub)
  UNION ALL SELECT iri, 'http://example.org/ontology#' || k, v, 'literal' FROM (
    SELECT iri, unnest(['url', 'download', 'name', 'curator', 'license', 'description', 'encoding', 'projection']) AS k,
           unnest([url, download, name, curator, license, description, encoding, projection]) AS v FROM ds)
  UNION ALL SELECT iri, 'http://example.org/ontology#' || k, v, 'literal' FROM (
    SELECT iri, unnest(['file_target', 'file_hash', 'url']) AS k, unnest([file_target, file_hash, url]) AS v FROM fl))
SELECT DISTINCT 'http://example.org/graph/meta' AS g, s, p, o, o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang
FROM t WHERE o IS NOT NULL"""
