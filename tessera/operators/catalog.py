"""Catalog operators: run-log reports, change detection, validation and naming.

The catalog tables (publishers, datasets, archive files, recipes, runs,
memberships) are small next to the data they describe, but the run log and
the file list still grow with every fetch, so every operator here is a
plain aggregate or equi-join that Spark can partially aggregate and spread
over many tasks.  Per-key top-k reports use a ranked window with a `rank <=
k` filter, which Spark turns into a map-side group limit before the shuffle,
so an object with a huge run history never sends more than k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def empty_strings() -> Column:
    """An empty `array<string>`."""
    return F.array().cast("array<string>")


def _blank(c: Column) -> Column:
    """NULL, or only white space."""
    return c.isNull() | (F.trim(c) == "")


# ---------------------------------------------------------------- run log


def last_dataset_runs(runs: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """`(dataset_id, last_run)`: the latest `dataset` run per dataset, optionally of some statuses only."""
    r = runs.where(F.col("kind") == "dataset")
    if statuses is not None:
        r = r.where(F.col("status").isin(statuses))
    return r.groupBy(F.col("object_id").alias("dataset_id")).agg(F.max("created").alias("last_run"))


def stale_datasets(datasets: DataFrame, runs: DataFrame, as_of: dt.datetime, age: dt.timedelta) -> DataFrame:
    """Datasets with no `dataset` run at or after `as_of - age`, with their latest run (any status)."""
    cutoff = F.lit(as_of - age).cast("timestamp")
    last = last_dataset_runs(runs)
    return (
        datasets.select("dataset_id")
        .join(last, "dataset_id", "left")
        .where(F.col("last_run").isNull() | (F.col("last_run") < cutoff))
        .select("dataset_id", "last_run")
    )


def changed_items(memberships: DataFrame, archive_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Member files due for merging: never merged, or their dataset ran successfully since the last merge."""
    last_ok = last_dataset_runs(runs, ["success"])
    files = archive_files.select("file_id", "dataset_id")
    m = memberships.select("aggregator_id", "file_id", "last_success").distinct()
    return (
        m.join(files, "file_id", "left")
        .join(last_ok, "dataset_id", "left")
        .where(F.col("last_success").isNull() | (F.col("last_run") > F.col("last_success")))
        .select("aggregator_id", "file_id", "last_success", "last_run")
    )


def run_summary(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per publisher: datasets processed, datasets failed (fail or invalid), and dataset runs."""
    r = runs.where(F.col("kind") == "dataset").select(F.col("object_id").alias("dataset_id"), "status")
    joined = r.join(datasets.select("dataset_id", "publisher_id"), "dataset_id")
    failed = F.col("status").isin("fail", "invalid")
    return joined.groupBy("publisher_id").agg(
        F.count_distinct("dataset_id").alias("processed"),
        F.count_distinct(F.when(failed, F.col("dataset_id"))).alias("failed"),
        F.count("*").alias("runs"),
    )


def latest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The `n` newest runs per `(kind, object_id)`, ties to the greater run id; rank 1 is the newest."""
    w = Window.partitionBy("kind", "object_id").orderBy(F.desc("created"), F.desc("run_id"))
    return (
        runs.select("kind", "object_id", "run_id", "status", "created")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def recent_failed_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The `n` newest runs overall that are neither successful nor running."""
    top = (
        runs.where(~F.col("status").isin("success", "running"))
        .orderBy(F.desc("created"), F.desc("run_id"))
        .limit(n)
    )
    # The window runs over the `n` rows left by the limit.
    w = Window.orderBy(F.desc("created"), F.desc("run_id"))
    return top.select("run_id", "kind", "object_id", "status", "created", "error", F.row_number().over(w).alias("rank"))


# ---------------------------------------------------------------- coverage and rules


def source_coverage(publishers: DataFrame, datasets: DataFrame, archive_files: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    """Per publisher: -1 if some file lacks a recipe (aggregator), 0 with no files, else 1."""
    member = memberships.select("file_id").distinct().withColumn("member", F.lit(True))
    files = (
        archive_files.select("file_id", "dataset_id", "rule_id")
        .join(datasets.select("dataset_id", "publisher_id"), "dataset_id")
        .join(member, "file_id", "left")
    )
    per_pub = files.groupBy("publisher_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rule_id").isNull()).alias("no_rule"),
        F.count_if(F.col("member").isNull()).alias("no_agg"),
    )

    def flag(missing: str) -> Column:
        return (
            F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, 0).when(F.col(missing) > 0, -1).otherwise(1).cast("int")
        )

    return publishers.select("publisher_id").join(per_pub, "publisher_id", "left").select(
        "publisher_id", flag("no_rule").alias("rules"), flag("no_agg").alias("aggregators")
    )


def rule_status(archive_files: DataFrame, recipes: DataFrame, datasets: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per file: `exempt` (hash-keyed source), `none`, `valid`, or `stale` when the file changed."""
    pubs = publishers.select("publisher_id", "hash_field")
    owners = datasets.select("dataset_id", "publisher_id").join(pubs, "publisher_id", "left")
    rec = recipes.select("rule_id", F.col("file_hash").alias("rule_hash"))
    f = archive_files.select("file_id", "dataset_id", "rule_id", "file_hash")
    joined = f.join(owners, "dataset_id", "left").join(rec, "rule_id", "left")
    status = (
        F.when(F.col("hash_field").isNotNull(), "exempt")
        .when(F.col("rule_hash").isNull(), "none")
        .when(F.col("rule_hash") == F.col("file_hash"), "valid")
        .otherwise("stale")
    )
    return joined.select("file_id", "rule_id", status.alias("status"))


# ---------------------------------------------------------------- validation and import


def split_tags(text: Column) -> Column:
    """Comma-separated text to trimmed, non-blank tags, first occurrence kept; NULL gives []."""
    tags = F.filter(F.transform(F.split(text, ","), lambda t: F.trim(t)), lambda t: t != "")
    return F.coalesce(F.array_distinct(tags), empty_strings())


def _bbox_pieces(bbox: Column) -> Column:
    return F.split(bbox, ",")


_BBOX_LIMITS = [180.0, 90.0, 180.0, 90.0]


def bbox_numbers(bbox: Column) -> Column:
    """The four trimmed pieces of a bounding box cast to double (NULL where not a number)."""
    return F.transform(_bbox_pieces(bbox), lambda p: F.trim(p).try_cast("double"))


def _in_range(nums: Column) -> Column:
    conds = [F.abs(F.get(nums, i)) <= F.lit(lim) for i, lim in enumerate(_BBOX_LIMITS)]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def bbox_violation(bbox: Column) -> Column:
    """`bbox_parts`, `bbox_number`, `bbox_range` or NULL for a bounding-box text (NULL is fine)."""
    pieces = _bbox_pieces(bbox)
    nums = bbox_numbers(bbox)
    return (
        F.when(bbox.isNull(), F.lit(None))
        .when(F.size(pieces) != 4, "bbox_parts")
        .when(~F.forall(nums, lambda x: x.isNotNull()), "bbox_number")
        .when(~_in_range(nums), "bbox_range")
    )


def json_is_valid(text: Column) -> Column:
    return F.try_parse_json(text).isNotNull()


def json_is_object(text: Column) -> Column:
    v = F.try_parse_json(text)
    return v.isNotNull() & (F.schema_of_variant(v).startswith("OBJECT"))


def validate_catalog(datasets: DataFrame) -> DataFrame:
    """Datasets with at least one violation, with their sorted violation codes."""
    checks = [
        bbox_violation(F.col("bbox")),
        F.when(F.col("other_meta").isNotNull() & ~json_is_valid(F.col("other_meta")), "bad_json"),
        F.when(_blank(F.col("url")), "no_url"),
        F.when(_blank(F.col("download")), "no_download"),
        F.when(_blank(F.col("name")), "no_name"),
    ]
    v = F.array_sort(F.array_compact(F.array(*checks)))
    return datasets.select("dataset_id", v.alias("violations")).where(F.size("violations") > 0)


def _is_http(c: Column) -> Column:
    return c.startswith("http://") | c.startswith("https://")


TRIMMED_FIELDS = ["url", "download", "name", "curator", "license", "description"]


def import_catalog_records(datasets: DataFrame) -> DataFrame:
    """Catalog rows with trimmed fields, split tags and the first failing rule in `error` (NULL if valid)."""
    t = {c: F.trim(F.col(c)) for c in TRIMMED_FIELDS}
    nums = bbox_numbers(F.col("bbox"))
    bad_bbox = F.col("bbox").isNotNull() & (
        (F.size(_bbox_pieces(F.col("bbox"))) != 4)
        | ~F.forall(nums, lambda x: x.isNotNull())
        | ~_in_range(nums)
    )
    error = (
        F.when(_blank(t["url"]) | _blank(t["download"]) | _blank(t["name"]), "missing_field")
        .when(~_is_http(t["url"]) | ~_is_http(t["download"]), "bad_url")
        .when(bad_bbox, "bad_bbox")
        .when(F.col("other_meta").isNotNull() & ~json_is_object(F.col("other_meta")), "bad_json")
    )
    return datasets.select(
        "dataset_id",
        "publisher_id",
        *[t[c].alias(c) for c in TRIMMED_FIELDS],
        split_tags(F.col("tags")).alias("tags"),
        error.alias("error"),
    )


def import_report(records: DataFrame) -> DataFrame:
    """Per publisher: total rows and rejected rows of an import."""
    return records.groupBy("publisher_id").agg(
        F.count("*").alias("total"), F.count_if(F.col("error").isNotNull()).alias("errors")
    )


# ---------------------------------------------------------------- names, types and routes


def sanitise_name(text: Column, limit: int = 85) -> Column:
    """Lower case, runs of characters outside `[a-z0-9_-]` made one '-', cut to `limit` characters."""
    return F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9_-]+", "-"), 1, limit)


def package_tags(text: Column) -> Column:
    tags = F.transform(F.split(text, ","), lambda t: F.regexp_replace(F.lower(F.trim(t)), "[^a-z0-9_-]+", "-"))
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != ""))), empty_strings())


def build_package_records(datasets: DataFrame, archive_files: DataFrame, publishers: DataFrame) -> DataFrame:
    """Publishable package records: sanitised name and tags, author, maintainer, sorted resource urls."""
    resources = archive_files.groupBy("dataset_id").agg(F.sort_array(F.collect_list("url")).alias("resources"))
    pubs = publishers.select("publisher_id", F.col("name").alias("maintainer"))
    name = F.coalesce(sanitise_name(F.col("name")), F.concat(F.lit("dataset-"), F.col("dataset_id").cast("string")))
    return (
        datasets.join(pubs, "publisher_id", "left")
        .join(resources, "dataset_id", "left")
        .select(
            "dataset_id",
            name.alias("package_name"),
            package_tags(F.col("tags")).alias("tags"),
            F.col("curator").alias("author"),
            "maintainer",
            F.coalesce("resources", empty_strings()).alias("resources"),
        )
    )


# File suffixes and their MIME types.
MIME_TYPES = {
    "csv": "text/csv",
    "zip": "application/zip",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "json": "application/json",
    "gz": "application/x-gzip",
    "7z": "application/x-7z-compressed",
    "nt": "application/n-triples",
}


def url_extension(url: Column) -> Column:
    """Lower-cased text after the last '.', cut before its last '&'; NULL without a '.' or with '%' or '/'."""
    tail = F.regexp_replace(F.substring_index(F.lower(url), ".", -1), "&[^&]*$", "")
    return F.when(url.contains(".") & ~tail.contains("%") & ~tail.contains("/"), tail)


def mime_type(ext: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv])[ext]


def file_types_by_url(datasets: DataFrame) -> DataFrame:
    ext = url_extension(F.col("download"))
    return datasets.select("dataset_id", ext.alias("ext")).withColumn("mime", mime_type(F.col("ext")))


# Routing of fetched files by suffix, and the stages each route needs.
ROUTES = {
    "archive": ["zip", "gz", "bz2", "tgz"],
    "shapefile": ["shp"],
    "table": ["csv", "tsv", "xls", "xlsx"],
    "graph": ["nt", "nq"],
}
STAGES = {
    "archive": ["expand"],
    "shapefile": ["convert", "load", "map", "publish"],
    "table": ["load", "map", "publish"],
    "graph": ["load_graph"],
    "unsupported": [],
}


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def path_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the last '/'-piece; NULL without a '.'."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def is_hidden(path: Column) -> Column:
    """The file name starts with '.', or any piece of the path starts with '__'."""
    return file_name(path).startswith(".") | F.exists(F.split(path, "/"), lambda p: p.startswith("__"))


def route_files(archive_files: DataFrame) -> DataFrame:
    ext = path_extension(F.col("file_target"))
    route = F.lit("unsupported")
    for name in reversed(list(ROUTES)):
        route = F.when(ext.isin(ROUTES[name]), name).otherwise(route)
    route = F.when(is_hidden(F.col("file_target")), "unsupported").otherwise(route)
    stages = F.create_map(
        *[x for name, st in STAGES.items() for x in (F.lit(name), F.array(*[F.lit(s) for s in st]).cast("array<string>"))]
    )
    return archive_files.select("file_id", ext.alias("ext"), route.alias("route")).withColumn(
        "stages", stages[F.col("route")]
    )


def header(headers: Column, name: str) -> Column:
    """Value of HTTP header `name`, matched case-insensitively (first match)."""
    hit = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name.lower())
    return F.get(hit, 0)["value"]


def resolve_download_names(archive_files: DataFrame) -> DataFrame:
    """File name from Content-Disposition, else the redirect Location, else the URL; type and size."""
    disposition = header(F.col("headers"), "Content-Disposition")
    location = header(F.col("headers"), "Location")
    length = header(F.col("headers"), "Content-Length")
    from_disp = F.regexp_extract(disposition, r'filename\s*=\s*"?([^";]*)"?', 1)
    from_loc = F.substring_index(file_name(location), "?", 1)
    name = F.coalesce(
        F.when(from_disp != "", from_disp), F.when(location.isNotNull(), from_loc), file_name(F.col("url"))
    )
    ctype = F.lower(F.trim(F.substring_index(F.col("content_type"), ";", 1)))
    size = F.when(length.rlike("^[0-9]+$"), length.try_cast("bigint")).otherwise(F.col("size"))
    return archive_files.select("file_id", name.alias("file_name"), ctype.alias("content_type"), size.alias("size"))


# ---------------------------------------------------------------- recipes


STEP_SCHEMA = (
    "array<struct<description:string,operation:struct<op:string,columnName:string,baseColumnName:string,"
    "similarValue:string,match:struct<id:string,name:string>>>>"
)
MAPPING_OP = "rdf-extension/save-rdf-schema"
RECON_OP = "core/recon"


def recipe_steps(recipes: DataFrame) -> DataFrame:
    """One row per step of every stored recipe: `rule_id, pos, op, column, similar, match_id, match_name`."""
    steps = recipes.select("rule_id", F.posexplode(F.from_json("history", STEP_SCHEMA)).alias("pos", "step"))
    op = F.col("step.operation")
    return steps.select(
        "rule_id",
        F.col("pos").cast("int").alias("pos"),
        op["op"].alias("op"),
        F.coalesce(op["columnName"], op["baseColumnName"]).alias("column"),
        op["similarValue"].alias("similar"),
        op["match"]["id"].alias("match_id"),
        op["match"]["name"].alias("match_name"),
    )


def search_rule_steps(recipes: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Steps with position, operation and column, flagging mapping steps; filtered by `predicate`."""
    steps = recipe_steps(recipes).select(
        "rule_id", "pos", "op", "column", F.coalesce(F.col("op") == MAPPING_OP, F.lit(False)).alias("is_mapping")
    )
    return steps.where(predicate) if predicate is not None else steps


def extract_aliases(recipes: DataFrame, prefix: str) -> DataFrame:
    """Distinct (original text, matched id, matched name) of reconciliation steps with ids under `prefix`."""
    steps = recipe_steps(recipes).where((F.col("op") == RECON_OP) & F.col("match_id").startswith(prefix))
    return steps.select("similar", "match_id", "match_name").distinct().orderBy("similar")


def diff_vocabularies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per term of either side (`term` columns): counts, which side has it, and repeats within a side."""
    lc = left.where(F.col("term").isNotNull()).groupBy("term").agg(F.count("*").alias("left_count"))
    rc = right.where(F.col("term").isNotNull()).groupBy("term").agg(F.count("*").alias("right_count"))
    j = lc.join(rc, "term", "full")
    l, r = F.coalesce("left_count", F.lit(0)), F.coalesce("right_count", F.lit(0))
    return j.select(
        "term",
        l.alias("left_count"),
        r.alias("right_count"),
        F.when(r == 0, "left_only").when(l == 0, "right_only").otherwise("both").alias("status"),
        ((l > 1) | (r > 1)).alias("duplicated"),
    )
