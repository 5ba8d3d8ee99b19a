"""Weighted rendezvous sharding: stable records, few moves when shards are added.

Every record draws one score per shard from a hash of its key and the shard
number, and goes to the shard with the highest score. Adding a shard can only
take records for which the new shard scores highest, so no record moves
between old shards. A shard of twice the weight receives twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sub-ranges of a shard that are numbered in parallel.
SLOT_BLOCKS = 512


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``. NULL counts as a key of its own."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard")))
    if len(scores) == 1:
        return F.lit(0)
    return F.greatest(*scores)["shard"]


def number_slots(df: DataFrame, shard: str, key: str, slot: str = "slot", blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column ``slot``.

    A shard is cut into ``blocks`` hash ranges of its keys. Ranges are numbered
    in parallel and start where the counts of the ranges before them end, so no
    task ever sorts a whole shard. The offsets are at most shards x ``blocks`` rows.
    """
    ranges = df.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
               .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(shard, "_block").orderBy(key)
    return (ranges.withColumn("_rank", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), [shard, "_block"])
            .withColumn(slot, F.col("_offset") + F.col("_rank"))
            .drop("_block", "_rank", "_offset"))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to each row of ``df``.

    ``grown_shard`` is the shard after adding one more of average weight.
    Columns of these names in ``df`` are replaced. An empty table stays empty.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = (df.drop("shard", "slot", "grown_shard")
              .withColumn("shard", shard_of(F.col(key), weights))
              .withColumn("grown_shard", shard_of(F.col(key), grown)))
    return number_slots(placed, "shard", key)


def write_shards(df: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write rows that carry ``shard`` and ``slot`` as Parquet, one folder per shard.

    ``path`` must not exist yet. ``files_per_shard`` writers share each shard.
    """
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    df.repartition(F.col("shard"), part).write.partitionBy("shard").parquet(path)
