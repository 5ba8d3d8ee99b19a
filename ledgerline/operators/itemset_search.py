"""Itemset searches that one fixed support can't express.

* :func:`top_itemsets` finds the most frequent itemsets of each group; the support
  that an itemset must beat rises while the search goes on.
* :func:`high_revenue_itemsets` finds those that earn most. Revenue grows and shrinks
  with an itemset, so the search is cut off by what an itemset could still earn.
* :func:`follow_itemsets` keeps frequent itemsets current as baskets arrive, and
  reads old baskets only when they have grown by half.

All go from smaller to larger itemsets. Each basket is only extended by items that
come after those it has, and counts are partial aggregations, so no group is ever
held by one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.layout import spread
from ledgerline.operators.mining import count_itemsets, frequent_itemsets, min_count, support_for_count
from ledgerline.sources.storage import cut_lineage

#: So many items make over a hundred pairs, enough for a first support to beat.
SEED_ITEMS = 15


def _after(rest: str = "rest"):
    """The elements of ``rest`` behind the exploded one at ``pos``."""
    return F.slice(rest, F.col("pos") + 2, F.size(rest))


def _best(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` first itemsets of each group, with their ``rank``: frequent ones, then small ones, then by items."""
    order = Window.partitionBy(group).orderBy(F.desc("baskets"), F.size("items"), "items")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _extend(held: DataFrame, group: str) -> DataFrame:
    return held.select(group, "items", F.posexplode("rest").alias("pos", "item"), "rest").select(
        group, F.concat("items", F.array("item")).alias("items"), _after().alias("rest"))


def _count(held: DataFrame, group: str) -> DataFrame:
    return held.groupBy(group, "items").agg(F.count("*").alias("baskets"))


def top_itemsets(purchases: DataFrame, group: str, basket: str, k: int = 100, item: str = "item") -> DataFrame:
    """The ``k`` most frequent itemsets of two or more items in each group: ``group, rank, items, baskets``.

    ``purchases`` has a row for each item of a basket; repeats change nothing, and rows without an item are
    left out. Ties go to the itemset with fewer items, then to the first by items.

    The pairs of each group's most frequent items give a first support that a pair must reach. After each size, the
    k-th best so far is what larger itemsets must beat, so only parts of better ones are extended.
    """
    bought = cut_lineage(purchases.select(group, F.col(basket).alias("basket"), F.col(item).alias("item")).where("item is not null").distinct())
    singles = cut_lineage(bought.groupBy(group, "item").agg(F.count("*").alias("baskets")))
    by_count = Window.partitionBy(group).orderBy(F.desc("baskets"), "item")
    seeds = singles.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= max(SEED_ITEMS, int((2 * k) ** 0.5) + 1))

    def baskets_of(items: DataFrame) -> DataFrame:
        kept = bought.join(items.select(group, "item"), [group, "item"], "left_semi").groupBy(group, "basket").agg(
            F.array_sort(F.collect_list("item")).alias("rest")).where(F.size("rest") > 1)
        return spread(cut_lineage(kept.select(group, F.array().cast("array<string>").alias("items"), "rest")))

    def to_beat(best: DataFrame) -> DataFrame:
        return best.where(F.col("rank") == k).select(group, F.col("baskets").alias("least"))

    first = to_beat(_best(_count(_extend(_extend(baskets_of(seeds), group), group), group), group, k))
    common = singles.join(first, group, "left").where(F.col("baskets") >= F.coalesce("least", F.lit(1)))
    held = _extend(baskets_of(common), group)
    best = None
    while True:
        held = _extend(held, group)
        counts = cut_lineage(_count(held, group))
        best = cut_lineage(_best(counts if best is None else counts.unionByName(best.drop("rank")), group, k))
        better = cut_lineage(counts.join(to_beat(best), group, "left").where(F.col("baskets") > F.coalesce("least", F.lit(0))).select(group, "items"))
        if better.isEmpty():
            return best.select(group, "rank", "items", "baskets")
        held = spread(cut_lineage(held.where(F.size("rest") > 0).join(better, [group, "items"], "left_semi")))


def high_revenue_itemsets(earnings: DataFrame, min_share: float, min_baskets: int, basket: str = "basket_id",
                          item: str = "item", revenue: str = "revenue") -> DataFrame:
    """Itemsets of two or more items that earn ``min_share`` of all revenue: ``items, baskets, revenue``.

    ``earnings`` has what each purchase earned, never below 0; several purchases of an item in a basket add up. An
    itemset earns what its own items earned in the baskets that hold all of them, ``min_baskets`` at least.

    An itemset is extended as long as its own revenue and that of all items behind it, in the baskets that hold it,
    reach the share: no extension can earn more.
    """
    bought = cut_lineage(earnings.where(F.col(item).isNotNull()).groupBy(F.col(basket).alias("basket"), F.col(item).alias("item"))
                         .agg(F.sum(revenue).alias("revenue")))
    least = min_share * (bought.agg(F.sum("revenue")).first()[0] or 0.0)
    # Sums of the same numbers differ by their order; a billionth less cuts off nothing that reaches the share.
    floor = least * (1 - 1e-9)
    whole = bought.groupBy("basket").agg(F.sum("revenue").alias("whole"))
    common = bought.join(whole, "basket").groupBy("item").agg(F.count("*").alias("n"), F.sum("whole").alias("most")).where(
        (F.col("n") >= min_baskets) & (F.col("most") >= floor))
    baskets = bought.join(common, "item", "left_semi").groupBy("basket").agg(F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("rest"))
    held = spread(cut_lineage(baskets.select(F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("revenue"), "rest")))
    found = held.select("items", F.lit(0).cast("long").alias("baskets"), "revenue").limit(0)
    while True:
        longer = held.select("items", "revenue", F.posexplode("rest").alias("pos", "next"), "rest").select(
            F.concat("items", F.array("next.item")).alias("items"), (F.col("revenue") + F.col("next.revenue")).alias("revenue"), _after().alias("rest"))
        behind = F.aggregate("rest", F.lit(0.0), lambda total, other: total + other["revenue"])
        counts = cut_lineage(longer.groupBy("items").agg(F.count("*").alias("baskets"), F.sum("revenue").alias("revenue"),
                                                         F.sum(F.col("revenue") + behind).alias("most"))
                             .where((F.col("baskets") >= min_baskets) & (F.col("most") >= floor)))
        if counts.isEmpty():
            return found
        found = found.unionByName(counts.where((F.size("items") > 1) & (F.col("revenue") >= least)).drop("most"))
        held = spread(cut_lineage(longer.where(F.size("rest") > 0).join(counts, "items", "left_semi")))


#: Itemsets are followed from this part of the support on, and mined anew once baskets have grown by this part.
RESERVE, GROWTH = 0.75, 0.5


def _loads_together(loads: list[tuple[date, int]], loaded: int) -> list[tuple[date, int]]:
    """The next loads that can be followed without mining the old baskets again: one at least."""
    taken, n = [], 0
    for day, size in loads:
        if taken and n + size > GROWTH * loaded:
            break
        taken.append((day, size))
        n += size
    return taken


def follow_itemsets(baskets: DataFrame, min_support: float, table: str) -> DataFrame:
    """Which itemsets each load of baskets makes frequent, or no longer so: ``day, items, change, baskets``.

    ``baskets`` has the ``day`` of the load and the distinct ``items`` of each basket. Loads are taken in order of
    their days. After each, the itemsets that ``ceil(min_support * N)`` of the N baskets so far hold are written to the
    Parquet table ``table``, as its partition ``day``; the last partition is what is frequent now.

    Counts are kept for all itemsets down to three quarters of the support. Any other can only become frequent if the
    new baskets alone hold it so often that mining these finds it. Old baskets are read for such newcomers, and
    mined again once half as many new ones have come.
    """
    spark = baskets.sparkSession
    baskets = cut_lineage(baskets.select("day", "items"))
    loads = [(row["day"], row["count"]) for row in baskets.groupBy("day").count().orderBy("day").collect()]
    loaded, changes = 0, spark.createDataFrame([], "day date, items array<string>, change string, baskets long")
    while loads:
        group = _loads_together(loads, loaded)
        loads = loads[len(group):]
        old, new = baskets.where(F.col("day") < group[0][0]), baskets.where(F.col("day").between(group[0][0], group[-1][0]))
        known_from = min_count(RESERVE * min_support, loaded)
        known = cut_lineage(frequent_itemsets(old, support_for_count(known_from, loaded))) if loaded else new.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
        size = sum(n for _, n in group)
        surprise = max(1, min_count(min_support, loaded + group[0][1]) - max(known_from - 1, 0))
        fresh = cut_lineage(frequent_itemsets(new, support_for_count(surprise, size)).select("items")) if surprise <= size else known.select("items").limit(0)
        newcomers = fresh.join(known, "items", "left_anti")
        if loaded and not newcomers.isEmpty():
            known = cut_lineage(known.unionByName(newcomers.join(count_itemsets(old, fresh), "items", "left").select("items", F.coalesce("freq", F.lit(0)).alias("freq"))))
        elif not loaded:
            known = newcomers.select("items", F.lit(0).cast("long").alias("freq"))
        states = cut_lineage(_states(known, count_itemsets(new, known.select("items"), by=("day",)), group, loaded, min_support))
        states.where("frequent").select("day", "items", "baskets").write.mode("append").partitionBy("day").parquet(table)
        changes = changes.unionByName(states.where("frequent != before").select(
            "day", "items", F.when(F.col("frequent"), "added").otherwise("removed").alias("change"), "baskets"))
        loaded += size
    return changes


def _states(known: DataFrame, daily: DataFrame, group: list[tuple[date, int]], loaded: int, min_support: float) -> DataFrame:
    """Each itemset after each load: how many baskets hold it, whether it is frequent, and whether it was before."""
    needed, n = [], loaded
    for day, size in group:
        n += size
        needed.append(F.struct(F.lit(day).alias("day"), F.lit(min_count(min_support, n)).cast("long").alias("needed")))
    so_far = Window.partitionBy("items").orderBy("day")
    rows = known.select("items", F.col("freq").alias("old"), F.inline(F.array(*needed))).join(daily, ["items", "day"], "left")
    rows = rows.withColumn("baskets", F.col("old") + F.sum(F.coalesce("freq", F.lit(0))).over(so_far)).withColumn("frequent", F.col("baskets") >= F.col("needed"))
    at_first = (F.col("old") >= min_count(min_support, loaded)) if loaded else F.lit(False)
    return rows.select("day", "items", "baskets", "frequent", F.coalesce(F.lag("frequent").over(so_far), at_first).alias("before"))
