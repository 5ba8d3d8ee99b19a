"""Writers: ID exports, text lines and tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that Spark escapes in the names of partition folders, and its name for NULL and empty values.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_ids(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = True) -> None:
    """Write a one-column ID list as header-less CSV into the folder ``path``.

    ``mode="overwrite"`` replaces the folder's contents; ``"errorifexists"``
    fails, leaving an existing folder untouched. ``single_file`` funnels the rows
    through one writer task so the folder holds exactly one part file, which
    an empty list still produces. For very large exports pass
    ``single_file=False`` to keep one file per partition.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", "false").csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one string column as newline-terminated text files."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_lines_per_group(df: DataFrame, path: str, group_cols: list[str], order_cols: list[str],
                          column: str = "value", mode: str = "errorifexists",
                          partitions: int | None = None) -> None:
    """Write text lines into one folder per group, lines in ``order_cols`` order.

    Rows of a group are hashed to one writer task and sorted there, so each
    group folder gets a single file with its lines in order. The partition
    count is given explicitly so adaptive execution cannot merge all groups
    into one writer task.

    A new folder on a mounted disk is written by plain file operations: there,
    Hadoop starts a process for every file and folder, which takes far longer
    than the lines do.
    """
    spark = df.sparkSession
    tasks = partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = _mounted(df, path)
    if folder and not os.path.exists(folder):
        names = [F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(_NO_VALUE)).alias(f"_group{i}") for i, c in enumerate(group_cols)]
        rows = df.select("*", *names).repartition(tasks, *[f"_group{i}" for i in range(len(names))])
        rows = rows.sortWithinPartitions(*[f"_group{i}" for i in range(len(names))], *order_cols)
        _write_group_files(rows.select(*[f"_group{i}" for i in range(len(names))], F.col(column).cast("binary")), folder, group_cols)
        return
    (df.repartition(tasks, *[F.col(c) for c in group_cols])
       .sortWithinPartitions(*group_cols, *order_cols)
       .select(*group_cols, F.col(column).alias("value"))
       .write.mode(mode).partitionBy(*group_cols).option("lineSep", "\n").text(path))


def _mounted(df: DataFrame, path: str) -> str | None:
    """``path`` as a plain file path, if it lies on a disk that is mounted here."""
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return whole.getPath() if whole.getScheme() == "file" else None


def _write_group_files(rows: DataFrame, folder: str, group_cols: list[str]) -> None:
    """Write sorted ``rows``, the names of their group and then a line, to one file a group. ``folder`` appears once all is written."""
    staging = f"{os.path.dirname(folder)}/.{os.path.basename(folder)}-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A file gets its name when it is complete, so a second attempt of a task spoils nothing.
        attempt, last, file = uuid.uuid4().hex, None, None

        def finish() -> None:
            if file:
                file.close()
                os.replace(file.name, f"{os.path.dirname(file.name)}/part-00000.txt")

        for batch in batches:
            *groups, lines = (column.to_pylist() for column in batch.columns)
            for group, members in groupby(zip(zip(*groups), lines), key=itemgetter(0)):
                if group != last:
                    finish()
                    place = "/".join([staging, *(f"{c}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value)}" for c, value in zip(group_cols, group))])
                    os.makedirs(place, exist_ok=True)
                    last, file = group, open(f"{place}/.{attempt}", "wb")
                file.writelines((line or b"") + b"\n" for _, line in members)
        finish()
        yield pa.RecordBatch.from_pydict({"done": pa.array([True])})

    os.makedirs(staging)
    rows.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()
    open(f"{staging}/_SUCCESS", "wb").close()
    os.rename(staging, folder)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
