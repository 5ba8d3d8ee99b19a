"""Spreading narrow work over the cluster's cores.

A small input file is read as a single partition, and every narrow step after
it (explodes, array work, model scoring) then runs in a single task. Inputs
with fewer partitions than the session's parallelism are redistributed
round-robin before such steps; inputs already split that finely are left
alone, so large tables pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, 1)


def scan_partitions(table: DataFrame) -> int:
    """Partitions of a table that is only read. Asking this of derived rows would run their shuffles."""
    return table.rdd.getNumPartitions()


def spread(table: DataFrame, minimum: int | None = None) -> DataFrame:
    """A written ``table`` with at least ``minimum`` (default: the session's parallelism) partitions."""
    want = minimum or parallelism(table)
    return table if scan_partitions(table) >= want else table.repartition(want)
