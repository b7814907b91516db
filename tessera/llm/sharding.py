"""Contiguous shards of nearly equal byte size from global prefix sums.

Rows are range-partitioned in the wanted order, so partitions follow each
other.  The totals of the partitions give each one's offset, a running sum
within the partition gives each row's place in the whole corpus, and equal
targets cut that line into shards.  No row leaves its partition for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rows import packed, unpacked
from tessera.session import staged


def balanced_shards(df: DataFrame, size: Column, order: list[Column], n_shards: int) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot` (gapless from 0 within the shard) to every row.

    Rows keep the given order along shards and slots; each shard ends within
    one row of its equal share of the total `size`.  NULL or negative sizes
    count as 0.  Rows equal in `order` may stand in either order.  With fewer
    rows than shards some shards stay empty; an empty table gives an empty
    result.  Columns of `df` called `shard` or `slot` are replaced.
    """
    keys = {f"k{i}": c for i, c in enumerate(order)}
    rows = packed(df, size=F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)), **keys)
    ordered = staged(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "shards",
    )
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.greatest(F.ceil(F.sum("bytes").over(everything) / n_shards), F.lit(1)).alias("target"),
    )
    within = Window.partitionBy("part").orderBy("at")
    middle = F.expr("bytes_before + running - size + size div 2")
    placed = (
        ordered.select("*", F.sum("size").over(within).alias("running"), F.row_number().over(within).alias("nth"))
        .join(offsets, "part")
        .select(
            "row",
            F.least(F.floor(middle / F.col("target")), F.lit(n_shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return unpacked(placed.join(first, "shard").withColumn("slot", F.col("place") - F.col("first")), "shard", "slot")
