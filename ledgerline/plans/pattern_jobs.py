"""Searches for item combinations beyond one fixed support: best per store, most profitable, current, not by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tokens import clean_basket
from ledgerline.operators import events, itemset_search, mining, significance
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import read_table


def top_itemsets_per_store(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Each store's ``k`` most frequent item combinations, for busy and quiet stores alike."""
    scans = events.bought(read_table(spark, tables_dir, "purchase_events"))
    return itemset_search.top_itemsets(scans, "store_id", "basket_id", k)


def high_revenue_itemsets(spark: SparkSession, tables_dir: str, min_share: float = 0.01, min_baskets: int = 50) -> DataFrame:
    """Item combinations that earn the most. Purchases without a sound price earn nothing."""
    scans = events.purchases(read_table(spark, tables_dir, "purchase_events"), ["basket_id", "unit_price"])
    price = F.col("unit_price")
    sound = price.isNotNull() & ~F.isnan(price) & (price >= 0) & (price < float("inf"))
    return itemset_search.high_revenue_itemsets(scans.withColumn("revenue", F.when(sound, F.col("qty") * price).otherwise(0.0)), min_share, min_baskets)


def update_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01, first_until: str = "2026-03-01") -> DataFrame:
    """Load the exports received before ``first_until`` at once, later ones day by day, and report what becomes or ceases to be frequent."""
    lines = read_table(spark, tables_dir, "basket_lines").select("line_id", "received_at", "value").distinct()
    received, start = F.to_date("received_at"), F.lit(first_until).cast("date")
    baskets = lines.select(F.when(received < start, F.date_sub(start, 1)).otherwise(received).alias("day"), clean_basket("value").alias("items"))
    return itemset_search.follow_itemsets(baskets, min_support, f"{new_run_dir(spark, 'frequent-itemsets')}/frequent")


def significant_basket_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Rules of the checkout baskets that simpler rules and chance don't explain."""
    scans = events.bought(read_table(spark, tables_dir, "purchase_events"))
    baskets = cut_lineage(events.collect_baskets(scans.select("basket_id", "item").distinct(), ["basket_id"]))
    itemsets = cut_lineage(mining.frequent_itemsets(baskets, min_support))
    return significance.significant_rules(itemsets, baskets.count())
