"""A Parquet table that takes keyed upserts by rewriting only the buckets it touches.

Rows live in ``buckets=<N>/bucket=<n>`` partitions, ``n`` a hash of the key columns
and ``N`` the number of buckets. The number is chosen from the size of the first
rows and stays with the table, so it can be reopened from any cluster. An upsert
reads the buckets its rows hash to, lets a merge function combine old and new
rows, writes the result to the shared folder and then overwrites exactly those
buckets. Buckets the batch does not touch are never read or written, so the cost
of a merge follows the size of the change, not of the table.

A merge that keeps, per key, the newest version seen so far makes replays of
the same batch harmless: rerunning it leaves the table unchanged.

Spark swaps the buckets in one by one when an upsert commits. If the driver dies
in that moment, a bucket can be missing; its rows are then still in the newest
``stage-*`` table of the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage

BUCKET = "bucket"
BUCKETS = "buckets"
#: Rows of the first write that a bucket holds on average at most.
ROWS_PER_BUCKET = 1_000_000


def bucket_of(key_cols: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


class KeyedTable:
    """A bucketed Parquet table at ``path`` keyed by ``key_cols``."""

    def __init__(self, spark: SparkSession, path: str, key_cols: list[str], buckets: int | None = None):
        """``buckets`` only counts for a new table; by default its first rows decide."""
        self.spark = spark
        self.path = path
        self.key_cols = list(key_cols)
        self._buckets = buckets

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(self.key_cols, buckets))

    def exists(self) -> bool:
        """True once the table folder has been written (a dynamic overwrite leaves no marker file)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def create(self, rows: DataFrame) -> None:
        """Write the table's first contents, replacing nothing but this path."""
        rows = cut_lineage(rows)
        buckets = self._buckets or max(self.spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_BUCKET))
        # Rebalancing gives small buckets one writer and splits large ones over several.
        (self._with_bucket(rows, int(buckets)).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKETS, BUCKET)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Combine ``changes`` with the rows of the buckets they touch and rewrite those buckets.

        ``merge(current, changes)`` receives both without the bucket column and
        returns the new contents of those buckets.
        """
        changes = cut_lineage(changes)
        if changes.isEmpty():
            return
        if not self.exists():
            self.create(merge(None, changes))
            return
        stored = self.spark.read.parquet(self.path)
        buckets = stored.select(BUCKETS).first()[0]
        touched = [r[0] for r in changes.select(bucket_of(self.key_cols, buckets)).distinct().collect()]  # at most `buckets` ints
        current = stored.where(F.col(BUCKET).isin(touched)).drop(BUCKETS, BUCKET)
        merged = cut_lineage(merge(current, changes))
        (self._with_bucket(merged, buckets).hint("rebalance", BUCKET)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKETS, BUCKET).parquet(self.path))
