"""Successor lookup along an ordered key, without gathering a key into one task.

``lead()`` over a window partitioned by the key puts every row of a key into
one task; a key holding a third of the table would then be processed by a
single core. Here the rows are instead range-partitioned on ``(key, order)``,
so a hot key is cut into several consecutive partitions like any other long
run of rows. Each partition is scanned once in order (Arrow batches through
pandas), and the only thing that crosses partitions is each partition's first
row: one small row per partition, gathered to the driver and shipped back to
the tasks so the last row of a partition can see the first row of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.sources.storage import cut_lineage_keep_layout


def with_successor(df: DataFrame, key: str, order_cols: list[str], carry: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for every ``c`` in ``carry``: the value of the next row of the same key.

    Rows are ordered by ``order_cols`` within a key; ``next_<c>`` is NULL on
    the last row of a key. ``order_cols`` must make the order total.
    """
    spark = df.sparkSession
    # without an explicit count adaptive execution may merge neighbouring ranges,
    # which keeps the order and sizes partitions to the data
    ranged = (df.repartitionByRange(partitions, key, *order_cols) if partitions
              else df.repartitionByRange(key, *order_cols))
    ordered = cut_lineage_keep_layout(ranged.sortWithinPartitions(key, *order_cols))

    head_cols = [key, *carry]
    heads = (ordered.groupBy(F.spark_partition_id().alias("pid"))
             .agg(F.min(F.struct(key, *order_cols, *[c for c in carry if c not in order_cols])).alias("h"))
             .select("pid", *[F.col(f"h.{c}").alias(c) for c in head_cols])
             .collect())  # one row per partition
    by_pid = {r["pid"]: tuple(r[c] for c in head_cols) for r in heads}
    following: dict[int, tuple] = {}
    nxt = None
    for pid in range(ordered.rdd.getNumPartitions() - 1, -1, -1):
        following[pid] = nxt
        if pid in by_pid:
            nxt = by_pid[pid]
    shipped = spark.sparkContext.broadcast(following)

    out_fields = list(ordered.schema.fields) + [
        StructField(f"next_{c}", ordered.schema[c].dataType, True) for c in carry]
    out_schema = StructType(out_fields)
    names = ordered.columns

    def link(rows, successors):
        rows = rows.reset_index(drop=True)
        successors = successors.reset_index(drop=True)
        same = rows[key].to_numpy() == successors[key].to_numpy()
        out = rows[names].copy()
        for c in carry:
            out[f"next_{c}"] = successors[c].astype(object).where(same, None).to_numpy()
        return out

    def scan(batches):
        # defined inside the function so executors receive it by value
        import pandas as pd
        from pyspark import TaskContext

        boundary = shipped.value.get(TaskContext.get().partitionId())
        pending = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if frame.empty:
                continue
            pending = frame.iloc[[-1]].reset_index(drop=True)
            body = frame.iloc[:-1]
            if not body.empty:
                yield link(body, frame.iloc[1:])
        if pending is not None:
            cols = [key, *carry]
            tail = pd.DataFrame([boundary], columns=cols) if boundary is not None else \
                pd.DataFrame({c: [None] for c in cols})
            yield link(pending, tail)

    return ordered.mapInPandas(scan, out_schema)

