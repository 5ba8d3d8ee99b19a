"""Frequent itemsets and association rules.

Two miners share one output shape, ``items array<string>, freq bigint``:

* :func:`frequent_itemsets` runs Spark's parallel FP-growth over all baskets
  at one support threshold. It never materialises item pairs: each partition
  grows FP-trees for its share of the items.
* :func:`grouped_frequent_itemsets` mines many independent basket groups at
  once (one per store, one per sliding window, ...), each against its own
  threshold ``ceil(s * N_group)``. It is a level-wise search written as
  DataFrame steps: every level extends the frequent itemsets found in a basket
  by one of the basket's later frequent items, counts the candidates with a
  partially aggregated ``groupBy`` and keeps those at or above their group's
  threshold. Only frequent items ever enter a candidate, so the work per basket
  is bounded by the frequent itemsets it holds, and no group is ever gathered
  into a single task: a store holding a third of all baskets is spread over
  every partition like any other.

A threshold is ``ceil(s * N)`` computed in double precision, with ``N`` the
number of baskets, empty ones included.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.layout import parallelism, scan_partitions, spread
from ledgerline.sources.storage import cut_lineage

_GROUP = "_group"


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest basket count that makes an itemset frequent: ``ceil(s * N)``."""
    return int(math.ceil(float(min_support) * float(n_baskets)))


def support_for_count(count: int, n_baskets: int) -> float:
    """A support whose threshold is exactly ``count`` baskets out of ``n_baskets``."""
    if n_baskets <= 0:
        return 1.0
    return (count - 0.5) / n_baskets


def fit_fpgrowth(baskets: DataFrame, min_support: float, min_confidence: float = 0.0,
                 items: str = "items", num_partitions: int | None = None) -> FPGrowthModel:
    """Fit Spark's FP-growth on a column of baskets with distinct items.

    The confidence is fixed here, on the estimator: a fitted model keeps the
    rules of the confidence it was fitted with.
    """
    fp = FPGrowth(itemsCol=items, minSupport=float(min_support), minConfidence=float(min_confidence))
    # written once, because the fit reads its baskets more than once
    table = cut_lineage(baskets.select(items))
    fp = fp.setNumPartitions(int(num_partitions or max(scan_partitions(table), parallelism(table))))
    return fp.fit(spread(table))


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items",
                      num_partitions: int | None = None) -> DataFrame:
    """All frequent itemsets of ``baskets``, items in code-point order."""
    model = fit_fpgrowth(baskets, min_support, items=items, num_partitions=num_partitions)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float,
                      items: str = "items", num_partitions: int | None = None) -> DataFrame:
    """Single-consequent rules with confidence, lift and support.

    For every frequent ``S`` of two or more items and ``y`` in ``S``, the rule
    ``S - {y} -> [y]`` is kept when ``freq(S) / freq(S - {y}) >= min_confidence``.
    """
    model = fit_fpgrowth(baskets, min_support, min_confidence, items=items, num_partitions=num_partitions)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent",
        "confidence", "lift", "support")


def _with_group(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def group_thresholds(baskets: DataFrame, min_support: float, group_cols: list[str]) -> DataFrame:
    """Per group: basket count ``n`` and frequency threshold ``min_count``."""
    return (baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("min_count", F.ceil(F.lit(float(min_support)) * F.col("n").cast("double")).cast("long")))


def grouped_frequent_itemsets(baskets: DataFrame, min_support: float, group_cols: list[str] | None = None,
                              items: str = "items", max_size: int | None = None,
                              thresholds: DataFrame | None = None) -> DataFrame:
    """Frequent itemsets of every basket group against the group's own threshold.

    ``baskets`` has one row per basket: the group columns and an array of
    distinct items. Returns the group columns, ``items`` (code-point order) and
    ``freq``. ``max_size`` stops the search after itemsets of that size.
    ``thresholds`` may supply precomputed ``group_cols, n, min_count`` rows.
    All itemsets are listed, so a support that makes every subset of a long
    basket frequent asks for more rows than any program can write.
    """
    group_cols = list(group_cols or [])
    src, g = _with_group(baskets.select(*group_cols, F.array_sort(F.array_distinct(items)).alias("items")),
                         group_cols)
    src = spread(cut_lineage(src.withColumn("_basket", F.monotonically_increasing_id())))
    if thresholds is None:
        thresholds = group_thresholds(src, min_support, g)
    elif not group_cols:
        thresholds = thresholds.withColumn(_GROUP, F.lit(0))
    thresholds = cut_lineage(thresholds.select(*g, "min_count"))

    # level 1: items held by enough baskets of their group
    exploded = src.select(*g, "_basket", F.explode("items").alias("item"))
    singles = (exploded.groupBy(*g, "item").agg(F.count(F.lit(1)).alias("freq"))
               .join(thresholds, g)
               .where(F.col("freq") >= F.col("min_count"))
               .drop("min_count"))
    singles = cut_lineage(singles)
    levels = [singles.select(*g, F.array("item").alias("items"), "freq")]
    if max_size == 1:
        return _finish(levels, group_cols)

    # each basket reduced to its frequent items: a semi-join on (group, item)
    # and a regroup per basket, so no list of frequent items is ever collected
    frequent_items = singles.select(*g, "item")
    reduced = (exploded.join(frequent_items, [*g, "item"], "left_semi")
               .groupBy(*g, "_basket").agg(F.array_sort(F.collect_list("item")).alias("items"))
               .where(F.size("items") >= 2))

    # occurrences: an itemset found in a basket plus the basket's items after its last one
    occ = reduced.select(*g, F.posexplode("items").alias("pos", "item"), "items")
    occ = occ.select(*g, F.array("item").alias("items"),
                     F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1).alias("rest"))
    occ = spread(cut_lineage(occ.where(F.size("rest") > 0)))

    size = 1
    while max_size is None or size < max_size:
        size += 1
        # candidates are a cheap explode of the materialised occurrences, so they
        # are recomputed for the next level rather than written out
        cand = occ.select(*g, "items", F.posexplode("rest").alias("pos", "item"), "rest")
        cand = cand.select(
            *g,
            F.concat("items", F.array("item")).alias("items"),
            F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"))
        frequent = (cand.groupBy(*g, "items").agg(F.count(F.lit(1)).alias("freq"))
                    .join(thresholds, g)
                    .where(F.col("freq") >= F.col("min_count"))
                    .drop("min_count"))
        frequent = cut_lineage(frequent)
        if frequent.isEmpty():
            break
        levels.append(frequent)
        if max_size is not None and size >= max_size:
            break
        keys = frequent.select(*g, "items")
        occ = spread(cut_lineage(cand.where(F.size("rest") > 0).join(keys, [*g, "items"], "left_semi")))
    return _finish(levels, group_cols)


def _finish(levels: list[DataFrame], group_cols: list[str]) -> DataFrame:
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(*group_cols, "items", F.col("freq").cast("long"))


def count_itemsets(baskets: DataFrame, itemsets: DataFrame, items: str = "items", by: tuple[str, ...] = ()) -> DataFrame:
    """In how many ``baskets`` each of the given ``itemsets`` is: ``items, freq``, for each group ``by`` itself.

    ``itemsets`` must hold every subset of its members, as frequent itemsets do.
    Baskets are then only extended along wanted itemsets, one item at a time.
    Itemsets that no basket holds are left out.
    """
    wanted = cut_lineage(itemsets.select(F.array_sort(items).alias("items")).distinct())
    largest = wanted.agg(F.max(F.size("items"))).first()[0] or 0
    held = baskets.select(*by, F.array().cast("array<string>").alias("items"), F.array_sort(F.array_distinct(items)).alias("rest"))
    counts = held.select(*by, "items", F.lit(0).cast("long").alias("freq")).limit(0)
    for size in range(1, largest + 1):
        longer = held.select(*by, "items", F.posexplode("rest").alias("pos", "item"), "rest").select(
            *by, F.concat("items", F.array("item")).alias("items"), F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"))
        held = cut_lineage(longer.join(wanted.where(F.size("items") == size), "items", "left_semi"))
        counts = counts.unionByName(held.groupBy(*by, "items").agg(F.count("*").alias("freq")))
    return counts


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float, group_cols: list[str] | None = None,
                        n_baskets: DataFrame | None = None) -> DataFrame:
    """Single-consequent rules from a complete set of frequent itemsets.

    Frequent itemsets are closed under subsets, so every antecedent's
    frequency is found by an equi-join on the itemset. With ``n_baskets``
    (group columns and ``n``) the rules also get ``support`` and ``lift``.
    """
    user_groups = list(group_cols or [])
    itemsets, g = _with_group(itemsets, user_groups)
    cand = (itemsets.where(F.size("items") >= 2)
            .select(*g, F.col("items").alias("whole"), F.col("freq").alias("freq_whole"),
                    F.explode("items").alias("y"))
            .select(*g, "whole", "freq_whole", F.array("y").alias("consequent"),
                    F.array_remove("whole", F.col("y")).alias("antecedent")))
    antecedents = itemsets.select(*g, F.col("items").alias("antecedent"),
                                  F.col("freq").alias("freq_antecedent"))
    rules = (cand.join(antecedents, [*g, "antecedent"])
             .withColumn("confidence", F.col("freq_whole") / F.col("freq_antecedent"))
             .where(F.col("confidence") >= F.lit(float(min_confidence))))
    cols = [*user_groups, "antecedent", "consequent", "confidence", "freq_whole", "freq_antecedent"]
    if n_baskets is None:
        return rules.select(*cols)
    counts, _ = _with_group(n_baskets.select(*user_groups, "n"), user_groups)
    singles = itemsets.where(F.size("items") == 1).select(
        *g, F.col("items").alias("consequent"), F.col("freq").alias("freq_consequent"))
    return (rules.join(singles, [*g, "consequent"])
            .join(F.broadcast(counts) if not user_groups else counts, g)
            .select(*cols, "freq_consequent", "n",
                    (F.col("freq_whole") / F.col("n")).alias("support"),
                    (F.col("confidence") / (F.col("freq_consequent") / F.col("n"))).alias("lift")))


def maximal_itemsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Frequent itemsets with no frequent proper superset.

    Frequent sets are closed under subsets, so ``S`` is maximal exactly when no
    frequent set one item larger contains it: every ``T - {y}`` is not maximal.
    """
    group_cols = list(group_cols or [])
    covered = (itemsets.where(F.size("items") >= 2)
               .select(*group_cols, F.col("items").alias("whole"), F.explode("items").alias("y"))
               .select(*group_cols, F.array_remove("whole", F.col("y")).alias("items"))
               .distinct())
    return (itemsets.join(covered, [*group_cols, "items"], "left_anti")
            .select(*group_cols, "items", "freq", F.size("items").cast("int").alias("size")))
