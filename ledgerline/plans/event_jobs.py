"""Jobs over the ``purchase_events`` scan stream (read here as a table).

Baskets built from scans feed the same miners as the text exports: the global
FP-growth for one basket population, the level-wise miner for many
populations at once (per store, per trailing week).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tokens import clean_basket
from ledgerline.operators import baskets as basket_ops
from ledgerline.operators import events as ops
from ledgerline.operators import mining, sketches
from ledgerline.sources.sinks import write_lines_per_group, write_table
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import read_table

EVENT_COLUMNS = ("event_id", "basket_id", "store_id", "customer_id", "channel", "ts", "ingest_ts",
                 "item", "qty", "unit_price")


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_events")


def dedupe_purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, written as a table and read back."""
    deduped = ops.dedupe_events(purchase_events(spark, tables_dir), EVENT_COLUMNS)
    path = f"{new_run_dir(spark, 'events-deduped')}/events"
    write_table(deduped, path)
    return spark.read.parquet(path)


def baskets_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per checkout, also exported as text lines per store and day."""
    baskets = cut_lineage(ops.checkout_baskets(purchase_events(spark, tables_dir)))
    write_lines_per_group(baskets, f"{new_run_dir(spark, 'basket-export')}/lines",
                          ["store_id", "day"], ["basket_id"])
    return baskets


def customer_bucket_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per loyalty customer, calendar month and four-day bucket."""
    return ops.customer_bucket_baskets(purchase_events(spark, tables_dir))


def mine_customer_bucket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at support 0.5 and confidence 0.5 over customer four-day baskets."""
    baskets = ops.customer_bucket_baskets(purchase_events(spark, tables_dir))
    return mining.association_rules(baskets, 0.5, 0.5).select("antecedent", "consequent", "confidence")


def rules_by_store(spark: SparkSession, tables_dir: str, min_support: float = 0.2,
                   min_confidence: float = 0.6) -> DataFrame:
    """Rules mined separately within each store's checkout baskets."""
    baskets = ops.checkout_baskets(purchase_events(spark, tables_dir)).select("store_id", "items")
    itemsets = mining.grouped_frequent_itemsets(baskets, min_support, ["store_id"])
    return mining.rules_from_itemsets(itemsets, min_confidence, ["store_id"]) \
        .select("store_id", "antecedent", "consequent", "confidence")


def sliding_week_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.3,
                       min_confidence: float = 0.6, window_days: int = 7,
                       first_end: str = "2026-01-07") -> DataFrame:
    """Rules re-mined for every day over the trailing ``window_days`` days of baskets.

    The first window ends on ``first_end``, the last on the latest basket date.
    Each basket joins the (at most ``window_days``) windows that cover its
    date, and all windows are mined together, each against its own basket
    count.
    """
    baskets = cut_lineage(ops.checkout_baskets(purchase_events(spark, tables_dir)).select("day", "items"))
    last = baskets.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "window_end date, antecedent array<string>, "
                                         "consequent array<string>, confidence double")
    member = ops.window_memberships(baskets, "day", window_days, first_end, F.lit(last))
    itemsets = mining.grouped_frequent_itemsets(member.select("window_end", "items"), min_support, ["window_end"])
    return mining.rules_from_itemsets(itemsets, min_confidence, ["window_end"]) \
        .select("window_end", "antecedent", "consequent", "confidence")


def late_purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived more than 24 hours after they happened."""
    return ops.late_events(purchase_events(spark, tables_dir))


def hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and events per store, event hour and item, late arrivals left out."""
    return ops.hourly_item_counts(ops.on_time_purchases(purchase_events(spark, tables_dir)))


def approx_distinct_customers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct loyalty customers per item (exact below 200)."""
    scans = ops.bought(purchase_events(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    return sketches.distinct_counts(scans, "item", "customer_id").withColumnRenamed("estimate", "customers")


def approx_top_items_per_store(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items per store by units."""
    totals = ops.units_per_store_item(purchase_events(spark, tables_dir))
    return sketches.top_per_group(totals, "store_id", "item", "units", k) \
        .select(F.col("store_id").cast("int"), "rank", "item", F.col("units").alias("units_estimate"))


def rules_by_department(spark: SparkSession, tables_dir: str, min_support: float = 0.3,
                        min_confidence: float = 0.6) -> DataFrame:
    """Rules between catalog departments, one department basket per basket line.

    Tokens map to the department of the catalog item with exactly that code;
    unknown tokens and items without a department drop out. Every line still
    counts as a basket, empty or not.
    """
    lines = read_table(spark, tables_dir, "basket_lines").select("value")
    catalog = read_table(spark, tables_dir, "item_catalog").select(
        F.col("item_code").alias("item"), "department").where(F.col("department").isNotNull())
    baskets = cut_lineage(basket_ops.clean_lines(lines, keep=()).withColumn("rid", F.monotonically_increasing_id()))
    n = baskets.count()
    departments = (baskets.select("rid", F.explode("items").alias("item"))
                   .join(catalog, "item")
                   .select("rid", "department").distinct()
                   .groupBy("rid").agg(F.collect_list("department").alias("items")))
    thresholds = spark.createDataFrame([(n, mining.min_count(min_support, n))], "n long, min_count long")
    itemsets = mining.grouped_frequent_itemsets(departments, min_support, thresholds=thresholds)
    return mining.rules_from_itemsets(itemsets, min_confidence).select("antecedent", "consequent", "confidence")


#: Chance that a sample misses a given frequent itemset, at most.
MISS = 1e-10


def sample_fraction(n: int, min_support: float, ratio: float, fraction: float) -> float:
    """The part of ``n`` baskets to sample: ``fraction``, or more where that is too few.

    An itemset at ``min_support`` must come up in ``ratio`` as many sampled baskets as expected,
    but for a chance of ``MISS`` (Chernoff's bound). Small tables are read whole.
    """
    needed = 2 * math.log(1 / MISS) / (min_support * (1 - ratio) ** 2)
    return min(1.0, max(fraction, needed / max(n, 1)))


def sampled_itemsets(lines: DataFrame, min_support: float, fraction: float, sample_ratio: float = 0.5, seed: int = 11) -> DataFrame:
    """Itemsets at ``min_support`` of the baskets in ``lines`` (``line_id, value``): ``items, est_support``.

    Rows are sampled by a hash of their line id and the seed, so the sample is
    the same on every run and partitioning. The sample is mined at the lower
    support ``min_support * sample_ratio`` to collect candidates, then every
    candidate's support is counted over all baskets and those at or above
    ``min_support`` are kept, so ``est_support`` carries no sampling error.
    Baskets are only extended along candidates, never to every subset.
    """
    baskets = cut_lineage(basket_ops.clean_lines(lines))
    n = baskets.count()
    part = sample_fraction(n, min_support, sample_ratio, fraction)
    if part < 1:
        picked = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(1_000_000)) < F.lit(math.ceil(part * 1_000_000))
        candidates = mining.frequent_itemsets(baskets.where(picked), min_support * sample_ratio).select("items")
        found = mining.count_itemsets(baskets, candidates)
    else:
        found = mining.frequent_itemsets(baskets, min_support)
    return (found.select("items", (F.col("freq") / F.lit(float(max(n, 1)))).alias("est_support"))
            .where(F.col("est_support") >= F.lit(float(min_support))))


def sampled_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.05, fraction: float = 0.1) -> DataFrame:
    """Frequent itemsets of the basket exports, looked for in a tenth of the lines and counted over all."""
    return sampled_itemsets(read_table(spark, tables_dir, "basket_lines").select("line_id", "value"), min_support, fraction)


def merge_daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and item, baskets received that day; each day's load replaces that day.

    Counts are written into a table partitioned by day with dynamic partition
    overwrite, so loading a day again replaces its partition instead of adding
    to it. The job loads every day, reloads the latest one, and reads back.
    """
    lines = read_table(spark, tables_dir, "basket_lines").select("line_id", "value", "received_at")
    path = f"{new_run_dir(spark, 'daily-item-counts')}/counts"
    days = daily_item_counts(lines)
    write_daily_counts(days, path)
    last_day = lines.agg(F.max(F.to_date("received_at"))).first()[0]
    if last_day is not None:
        write_daily_counts(daily_item_counts(lines.where(F.to_date("received_at") == F.lit(last_day))), path)
    return spark.read.parquet(path).select("day", "item", "baskets")


def daily_item_counts(lines: DataFrame) -> DataFrame:
    """Baskets per receive day and item, each line id counted once."""
    distinct_lines = lines.select("line_id", "received_at", "value").distinct()
    baskets = distinct_lines.select(F.to_date("received_at").alias("day"),
                                    clean_basket("value").alias("items"))
    return (baskets.select("day", F.explode("items").alias("item"))
            .groupBy("day", "item").agg(F.count(F.lit(1)).alias("baskets")))


def write_daily_counts(counts: DataFrame, path: str) -> None:
    """Replace the partitions of the days present in ``counts``, leaving other days untouched."""
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def rules_by_channel(spark: SparkSession, tables_dir: str, min_support: float = 0.2,
                     min_confidence: float = 0.6) -> DataFrame:
    """Rules mined separately for each checkout channel (till, self-checkout, online).

    A basket belongs to the channel of its scans; all channels are mined in one
    pass of the level-wise miner, each against its own basket count.
    """
    scans = ops.bought(purchase_events(spark, tables_dir))
    pairs = scans.select("basket_id", "channel", "item").distinct()
    baskets = ops.collect_baskets(pairs, ["basket_id", "channel"]).select("channel", "items")
    itemsets = mining.grouped_frequent_itemsets(baskets, min_support, ["channel"])
    return mining.rules_from_itemsets(itemsets, min_confidence, ["channel"]) \
        .select("channel", "antecedent", "consequent", "confidence")
