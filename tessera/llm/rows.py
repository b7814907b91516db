"""Carry a caller's rows through an operator whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table


def packed(df: DataFrame, **work: Column) -> DataFrame:
    """One struct column `row` with all columns of `df`, and the working columns `work` beside it."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in work.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of `row`, then those named in `added`, which replace columns of the same name."""
    new = {a.lower() for a in added}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in new]
    return df.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], *added)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table `documents`, in a session that hands whole texts to Python workers in small batches."""
    small_batches(spark)
    return read_table(spark, tables_dir, "documents")


def small_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds at once: 2,000 rows or 4 MB, whichever comes first."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2_000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)
