"""Text files in one folder per key: names, headers, and what they replace."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sinks.folders import write_line_folders


def test_each_key_has_a_folder_that_spark_reads_back(spark, tmp_path):
    path = str(tmp_path / "out")
    keys = ["http://example.org/graph/a", "citt\u00e0 100%", "x=[y]"]
    old = spark.createDataFrame([("gone", "old")], "g string, line string")
    write_line_folders(old, path, "line")
    lines = spark.createDataFrame([(k, f"{i:04}") for k in keys for i in range(700)], "g string, line string")
    write_line_folders(lines, path, "line", header="head")
    back = spark.read.text(path)
    assert {(r.g, r.n) for r in back.where("value <> 'head'").groupBy("g").agg(F.count_distinct("value").alias("n")).collect()} == {(k, 700) for k in keys}
    assert back.where("value <> 'head'").count() == 2100
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".txt"):
                with open(os.path.join(folder, name)) as file:
                    head, *rest = file.read().splitlines()
                assert head == "head" and rest == sorted(rest)
