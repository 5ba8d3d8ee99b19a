"""Bounded samples to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_in_hash_order(df: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of at most ``most`` keys, always the same ones.

    Only keys are sorted; whole rows are never gathered in one task.
    """
    keys = df.select(F.col(key).alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(most)
    return df.join(F.broadcast(keys), F.col(key) == F.col("_key"), "left_semi")
