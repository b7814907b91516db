"""Jobs that write into stores which already hold something: what they replace, what they leave, what a rerun skips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import catalog_jobs, event_jobs, linkage_jobs
from tessera.session import read_table

QUADS = "g string, s string, p string, o string, o_kind string, datatype string, lang string"


def quad(g: str, s: str, o: str = "x") -> tuple:
    return g, s, "urn:p", o, "literal", None, None


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def files_of(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if "g=" in d}


def test_events_are_scanned_once(spark, sf0001):
    plan = event_jobs.map_event_rows_to_graph(spark, sf0001, write=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 3  # events, files and datasets


def test_merge_skips_members_unchanged_since_the_last(spark, sf0001, tmp_path):
    for name in ("memberships", "archive_files", "datasets", "runs"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    read_table(spark, sf0001, "quads").limit(0).write.parquet(str(tmp_path / "quads.parquet"))
    late, early = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2100, 1990))

    first = rows(linkage_jobs.aggregate_places(spark, sf0001, now=late, out=str(tmp_path / "first")))
    again = linkage_jobs.aggregate_places(spark, str(tmp_path), previous=str(tmp_path / "first"), out=str(tmp_path / "again"))
    assert {r[:2] for r in rows(again)} == {r[:2] for r in first} != set()  # no graph was read: the tables have none now
    stamps = spark.read.parquet(str(tmp_path / "again" / "memberships"))
    assert rows(stamps) == rows(spark.read.parquet(str(tmp_path / "first" / "memberships")))

    linkage_jobs.aggregate_places(spark, sf0001, now=early, out=str(tmp_path / "old"))
    ran = read_table(spark, sf0001, "runs").where("kind = 'dataset' AND status = 'success'").select(F.col("object_id").alias("dataset_id"))
    changed = read_table(spark, sf0001, "archive_files").join(ran, "dataset_id", "left_semi").select("file_id")
    left = linkage_jobs.aggregate_places(spark, str(tmp_path), previous=str(tmp_path / "old"), out=str(tmp_path / "left"))
    places = spark.read.parquet(str(tmp_path / "left" / "places"))
    assert places.join(changed, "file_id", "left_semi").isEmpty()  # read again, and gone
    assert left.count() < len(first)


def test_members_without_a_file_are_not_stamped(spark, odd, tmp_path):
    linkage_jobs.aggregate_places(spark, odd, out=str(tmp_path / "out"))
    stamps = spark.read.parquet(str(tmp_path / "out" / "memberships"))
    known = read_table(spark, odd, "archive_files").join(read_table(spark, odd, "datasets"), "dataset_id", "left_semi")
    unknown = stamps.join(known, "file_id", "left_anti").select("aggregator_id", "file_id", "first_success", "last_success")
    before = read_table(spark, odd, "memberships").select(unknown.columns)
    assert unknown.exceptAll(unknown.intersect(before)).isEmpty()


def test_import_replaces_all_a_publisher_had(spark, sf0001, tmp_path):
    catalog, tables = str(tmp_path / "catalog"), str(tmp_path / "tables")
    catalog_jobs.import_catalog_records(spark, sf0001, catalog_path=catalog)
    before = catalog_jobs.catalog_datasets(spark, catalog)
    publisher = before.agg(F.min("publisher_id")).first()[0]
    others = before.where(F.col("publisher_id") != publisher).count()
    one = read_table(spark, sf0001, "datasets").where(F.col("publisher_id") == publisher)
    one.withColumn("url", F.lit(None).cast("string")).write.parquet(f"{tables}/datasets.parquet")  # nothing valid is left
    catalog_jobs.import_catalog_records(spark, tables, catalog_path=catalog)
    after = catalog_jobs.catalog_datasets(spark, catalog)
    assert after.where(F.col("publisher_id") == publisher).isEmpty() and after.count() == others
    held = catalog_jobs.quarantined_records(spark, catalog).where(F.col("publisher_id") == publisher)
    assert {r["error"] for r in held.collect()} == {"missing_field"}
