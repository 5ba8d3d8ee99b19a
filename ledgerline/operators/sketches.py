"""Approximate summaries: quantiles, distinct counts and heavy hitters.

All are aggregations with mergeable partial states (quantile summaries,
HyperLogLog registers, partial sums), so each task summarises its own rows and
only the small summaries are shuffled, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUANTILES = (0.25, 0.5, 0.75, 0.99)


def grouped_quantiles(df: DataFrame, value: str, group: str, quantiles: tuple[float, ...] = QUANTILES,
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` (NULL is a group of its own).

    ``accuracy`` bounds the rank error to ``1 / accuracy`` of each group's size.
    NULL and NaN values are ignored.
    """
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = clean.groupBy(group).agg(F.percentile_approx(value, qs, accuracy).alias("values"))
    return est.select(group, F.posexplode("values").alias("i", "value")) \
        .select(group, F.element_at(qs, F.col("i") + 1).alias("q"), "value")


def distinct_counts(df: DataFrame, key: str, value: str, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``.

    HyperLogLog++ with relative standard deviation ``rsd`` estimates every key.
    Keys whose estimate is below ``exact_below`` are then counted exactly, by
    first reducing the rows to distinct pairs, so small counts carry no
    sketch error at all. Those keys have few distinct values by construction,
    so the exact pass is cheap whatever the table size.
    """
    rows = df.where(F.col(value).isNotNull())
    est = rows.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select(key)
    exact = (rows.join(small, key, "left_semi").select(key, value).distinct()
             .groupBy(key).agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, key, "left")
            .select(key, F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("estimate")))


def top_per_group(totals: DataFrame, group: str, item: str, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` largest ``measure`` per ``group``, ties by ``item`` ascending, with ``rank``.

    ``totals`` holds one row per ``(group, item)``, so a group's window holds
    its distinct items, not its raw rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
