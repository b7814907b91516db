"""OpenStreetMap XML files as tables of nodes and ways.

Spark's XML source splits the files by element, so one large extract is read
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAGS = "tag array<struct<_k string, _v string>>"
NODE = f"_id long, _lat double, _lon double, _version int, _timestamp string, {TAGS}"
WAY = f"_id long, _timestamp string, nd array<struct<_ref long>>, {TAGS}"


def elements(spark: SparkSession, paths: list[str] | str, name: str, schema: str) -> DataFrame:
    """One row per element `name` of the XML files, attributes with the prefix `_`; damaged elements fail the read."""
    reader = spark.read.format("xml").schema(schema).option("rowTag", name).option("mode", "FAILFAST")
    return reader.option("ignoreSurroundingSpaces", False).option("nullValue", "\0").load(paths)


def tag_map() -> Column:
    """The tags of an element as a map, empty without any; of a repeated key the last value counts."""
    tags = F.coalesce("tag", F.array().cast("array<struct<_k:string,_v:string>>"))
    later = lambda t, i: F.exists(F.slice(tags, i + 2, F.size(tags)), lambda o: o["_k"] == t["_k"])
    return F.map_from_entries(F.filter(tags, lambda t, i: ~later(t, i)))


def read_nodes(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """`(id, lat, lon, version, tags, changed)` of every node."""
    nodes = elements(spark, paths, "node", NODE)
    return nodes.select(
        F.col("_id").alias("id"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_version").alias("version"),
        tag_map().alias("tags"),
        F.col("_timestamp").cast("timestamp").alias("changed"),
    )


def read_ways(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """`(id, refs, tags, changed)` of every way, its node references in order with repeats."""
    refs = F.coalesce("nd._ref", F.array().cast("array<long>"))
    ways = elements(spark, paths, "way", WAY)
    return ways.select(F.col("_id").alias("id"), refs.alias("refs"), tag_map().alias("tags"), F.col("_timestamp").cast("timestamp").alias("changed"))
