"""Running counts over ordered values, and distances between distributions.

Values are counted first, so a value that a third of all rows share is one row. The
distinct values are then dealt out in ranges. Each range adds up its own counts, and
what stands in the ranges before it is added afterwards; no group of values is ever
sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.storage import cut_lineage


def running_totals(counts: DataFrame, groups: list[str], value: str, amounts: dict[str, str]) -> DataFrame:
    """``counts`` with a total for each column of ``amounts``: its sum over the group's values up to the row's own.

    ``amounts`` maps columns to the names of their totals. ``counts`` has each value of a group
    once, and no NULL in ``groups``.
    """
    # The range of a row is written with it, so that it stays the same however the rows are dealt out later.
    placed = cut_lineage(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    sums = placed.groupBy(*groups, "_range").agg(*[F.sum(amount).alias(f"_{total}") for amount, total in amounts.items()])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, "_range", *[F.coalesce(F.sum(f"_{total}").over(earlier), F.lit(0)).alias(f"_{total}") for total in amounts.values()])
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(before, [*groups, "_range"]).select(
        *counts.columns, *[(F.sum(amount).over(within) + F.col(f"_{total}")).alias(total) for amount, total in amounts.items()])


def largest_distances(baseline: DataFrame, samples: DataFrame, feature: str, sample: str, value: str) -> DataFrame:
    """How far each sample's distribution of each feature lies from the baseline's: ``feature, sample, n, distance``.

    Both tables have a row for each observation. ``distance`` is the largest difference, over all
    numbers x, between the shares of values up to x (the Kolmogorov-Smirnov statistic), and NULL if the
    feature has no baseline; ``n`` counts the sample's values. No column may be NULL.
    """
    base = baseline.groupBy(feature, value).agg(F.count("*").alias("_base"))
    own = cut_lineage(samples.groupBy(feature, sample, value).agg(F.count("*").alias("_own")))
    values = base.unionByName(own.select(feature, value, F.lit(0).cast("long").alias("_base"))).groupBy(feature, value).agg(F.sum("_base").alias("_base"))
    values = running_totals(values, [feature], value, {"_base": "_base_up_to"})
    sizes = base.groupBy(feature).agg(F.sum("_base").alias("_base_all"))
    both = (running_totals(own, [feature, sample], value, {"_own": "_own_up_to"})
            .join(own.groupBy(feature, sample).agg(F.sum("_own").alias("n")), [feature, sample])
            .join(values, [feature, value]).join(sizes, feature, "left"))
    # Between two values of the sample only the baseline rises, so the largest difference lies just before or at one of them.
    gap = lambda base_count, own_count: F.abs(base_count / F.col("_base_all") - own_count / F.col("n"))
    at = gap(F.col("_base_up_to"), F.col("_own_up_to"))
    before = gap(F.col("_base_up_to") - F.col("_base"), F.col("_own_up_to") - F.col("_own"))
    return both.groupBy(feature, sample).agg(F.first("n").alias("n"), F.max(F.greatest(at, before)).alias("distance"))


def medians(rows: DataFrame, feature: str, value: str) -> DataFrame:
    """The exact median of each feature: ``feature, median``, the mean of the middle two if their number is even."""
    counts = rows.groupBy(feature, value).agg(F.count("*").alias("_n"))
    placed = running_totals(counts, [feature], value, {"_n": "_up_to"}).join(counts.groupBy(feature).agg(F.sum("_n").alias("_all")), feature)
    reaches = lambda place: F.min(F.when(2 * F.col("_up_to") >= place, F.col(value)))
    return placed.groupBy(feature).agg(((reaches(F.col("_all")) + reaches(F.col("_all") + 1)) / 2).alias("median"))
