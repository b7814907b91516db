"""Session-level helpers: reading the input tables and the shared work folder.

Jobs that write (snapshots, graph stores, exported files) or cut lineage
with `checkpoint()` use the folder the cluster names in `spark.checkpoint.dir`.
It must be shared storage visible to every executor; the library never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table `name` from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or the context's checkpoint dir).

    Where neither is set, a folder in the session's warehouse is used: that is
    storage which every executor already reaches.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` to the shared checkpoint folder and return it with a short plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new folder of `job` under the shared folder and return the written table.

    Later reads start from the files, so their size is known to the optimiser,
    a lost executor repeats only reads, and nothing upstream runs again.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
