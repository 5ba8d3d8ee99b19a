"""Purchase-event operators: deduplication, basket assembly and event-time reports.

Scan events arrive with repeated deliveries (same ``event_id``, identical row).
Whatever counts events or units first removes those copies. Only real purchases
count: a non-NULL item and a positive quantity. Items are compared
exactly as stored.

Baskets are assembled by first reducing the events to distinct
``(basket, item)`` pairs -- an aggregation with map-side partial results, so a
basket or store that holds a huge share of all rows is already collapsed
before anything is grouped -- and only then collecting each basket's items.
A collected array is bounded by the number of distinct items, never by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import micros_between

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def dedupe_events(events: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                  key: str = "event_id") -> DataFrame:
    """One row per event id, keeping ``columns`` (default: all).

    Copies of an event are identical rows, so a ``distinct`` over the key and
    the needed columns removes them: it prunes the scan to those columns and
    runs as a hash aggregation whose map side already collapses copies.
    """
    cols = list(dict.fromkeys([key, *(columns or events.columns)]))
    return events.select(*cols).distinct()


def purchases(events: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated scans of real items: item not NULL and quantity above zero."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "item", "qty"]))
    return bought(dedupe_events(events, cols))


def bought(events: DataFrame) -> DataFrame:
    """Scans of real items, copies included.

    Enough where copies change nothing, as for distinct items: it needs no shuffle.
    """
    return events.where(F.col("item").isNotNull() & (F.col("qty") > 0))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding down, for signed longs."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def collect_baskets(pairs: DataFrame, basket_cols: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """Each basket's distinct items, ascending by code point."""
    aggs = [F.array_sort(F.collect_list("item")).alias("items")] + list(extra_aggs or [])
    return pairs.groupBy(*basket_cols).agg(*aggs)


def checkout_baskets(events: DataFrame) -> DataFrame:
    """One basket per checkout: ``basket_id, store_id, day, items, value``.

    ``day`` is the date of the basket's earliest purchase scan and ``value`` the
    items joined by single spaces (an item holding a space keeps it).
    """
    scans = bought(events).select("basket_id", "store_id", "item", "ts")
    pairs = scans.groupBy("basket_id", "item").agg(F.min("ts").alias("first_ts"), F.min("store_id").alias("store_id"))
    baskets = collect_baskets(pairs, ["basket_id"], [F.min("store_id").alias("store_id"),
                                                    F.to_date(F.min("first_ts")).alias("day")])
    return baskets.select("basket_id", F.col("store_id").cast("int"), "day", "items",
                          F.array_join("items", " ").alias("value"))


def customer_bucket_baskets(events: DataFrame, bucket_days: int = 4) -> DataFrame:
    """Items a loyalty customer bought per calendar month and ``bucket_days``-day bucket.

    ``bucket = (day_of_month - 1) div bucket_days``; guests (NULL customer) are left out.
    """
    scans = bought(events).where(F.col("customer_id").isNotNull())
    keyed = scans.select(
        "customer_id", "item", F.year("ts").alias("year"),
        F.month("ts").cast("int").alias("month"),
        floor_div(F.dayofmonth("ts").cast("long") - 1, bucket_days).cast("int").alias("bucket"))
    return collect_baskets(keyed.distinct(), ["customer_id", "year", "month", "bucket"]).drop("year")


def late_events(events: DataFrame, max_delay_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Events that arrived more than ``max_delay_micros`` after they happened."""
    delay = micros_between("ts", "ingest_ts")
    return (dedupe_events(events, ["store_id", "ts", "ingest_ts"])
            .select("event_id", "store_id", "ts", "ingest_ts", delay.alias("_delay"))
            .where(F.col("_delay") > F.lit(max_delay_micros))
            .select("event_id", "store_id", "ts", "ingest_ts",
                    floor_div(F.col("_delay"), MICROS_PER_SECOND).alias("delay_seconds")))


def on_time_purchases(events: DataFrame, max_delay_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Purchase scans that arrived within ``max_delay_micros`` of happening."""
    return (purchases(events, ["store_id", "ts", "ingest_ts"])
            .where(micros_between("ts", "ingest_ts") <= F.lit(max_delay_micros)))


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its hour, built from its fields so no time zone is involved."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_item_counts(scans: DataFrame) -> DataFrame:
    """Units and events per store, hour of event time and item."""
    return (scans.groupBy("store_id", hour_start("ts").alias("window_start"), "item")
            .agg(F.sum("qty").cast("long").alias("units"), F.count(F.lit(1)).alias("events")))


def units_per_store_item(events: DataFrame) -> DataFrame:
    return purchases(events, ["store_id"]).groupBy("store_id", "item").agg(F.sum("qty").cast("long").alias("units"))


def window_memberships(baskets: DataFrame, day_col: str, window_days: int,
                       first_end: str | Column, last_end: str | Column) -> DataFrame:
    """Each basket once per trailing window that holds it, as ``window_end``.

    A basket dated ``d`` belongs to the windows ending ``d .. d + window_days - 1``
    that fall within ``[first_end, last_end]``; every basket is copied at most
    ``window_days`` times.
    """
    first = F.lit(first_end).cast("date") if isinstance(first_end, str) else first_end
    last = F.lit(last_end).cast("date") if isinstance(last_end, str) else last_end
    offsets = F.sequence(F.lit(0), F.lit(window_days - 1))
    return (baskets.select("*", F.explode(offsets).alias("_k"))
            .withColumn("window_end", F.date_add(F.col(day_col), F.col("_k")))
            .where((F.col("window_end") >= first) & (F.col("window_end") <= last))
            .drop("_k"))
