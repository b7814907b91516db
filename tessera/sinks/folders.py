"""Text files in one folder per key, for keys in any number.

Spark's own partitioned writer moves every folder into place one after the
other when a job ends, which takes longer than writing the rows once there are
many thousands of folders.  Here each task writes its files where they stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.sources.archives import storage


def folder_name(column: str, value: object) -> str:
    """`column=value` with the characters escaped that Spark escapes in names of partition folders."""
    return f"{column}=" + re.sub(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda m: f"%{ord(m[0]):02X}", str(value))


def write_line_folders(lines: DataFrame, path: str, order: str, extension: str = "txt", header: str | None = None) -> None:
    """Replace what is at `path` by the lines of `lines (key, line)`, in one folder per value of the key, its first column.

    Lines are sorted by `order`; a key with very many lines spans several files,
    each with the `header`.  A task that runs again writes the same files again.
    """
    key, text = lines.columns[:2]
    lines.select(key, text).limit(0).write.mode("overwrite").partitionBy(key).text(path)
    system, root = storage(path)
    first = "" if header is None else header + "\n"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05}.{extension}"
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        written = 0
        for value, group in groupby(rows, itemgetter(0)):
            folder = f"{root}/{folder_name(key, '__HIVE_DEFAULT_PARTITION__' if value is None else value)}"
            system.create_dir(folder)
            with system.open_output_stream(f"{folder}/{name}") as file:
                file.write(first.encode())
                for some in batched(group, 1000):
                    file.write("".join(f"{line}\n" for _, line in some).encode())
            written += 1
        yield pa.RecordBatch.from_arrays([pa.array([written])], ["files"])

    sorted_lines = lines.repartitionByRange(key, order).sortWithinPartitions(key, order).select(key, text)
    sorted_lines.mapInArrow(run, "files long").groupBy().sum().collect()
