"""What customers buy in which order, over any number of visits.

A visit is the set of items a customer bought on one day. Sequences of item sets are
found by Spark's PrefixSpan: each frequent sequence is only extended by items that
are still frequent in what customers bought after it.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.mining import min_count, support_for_count
from ledgerline.sources.storage import cut_lineage

#: PrefixSpan asks for a greatest number of items in a sequence; no customer has as many.
ANY_LENGTH = 2**31 - 1


def frequent_sequences(purchases: DataFrame, min_support: float, customer: str = "customer_id", day: str = "day",
                       item: str = "item") -> DataFrame:
    """Sequences of item sets that at least ``ceil(min_support * N)`` customers support: ``sequence, customers``.

    ``purchases`` has a row for each item a customer bought on a day; repeats change nothing, rows
    without a customer or an item are left out. A customer supports a sequence if its sets lie in as
    many different visits, in order. Items of a set ascend by code point. Items that too few customers
    ever bought are dropped before any history is put together, so histories stay short.
    """
    bought = cut_lineage(purchases.select(F.col(customer).alias("customer"), F.col(day).alias("day"), F.col(item).alias("item"))
                         .where("customer is not null and item is not null").distinct())
    least = max(1, min_count(min_support, bought.select("customer").distinct().count()))
    common = bought.select("customer", "item").distinct().groupBy("item").count().where(F.col("count") >= least)
    visits = bought.join(common, "item", "left_semi").groupBy("customer", "day").agg(F.array_sort(F.collect_list("item")).alias("items"))
    histories = cut_lineage(visits.groupBy("customer").agg(F.array_sort(F.collect_list(F.struct("day", "items"))).alias("visits"))
                            .select(F.col("visits.items").alias("sequence")))
    support = support_for_count(least, histories.count())
    found = PrefixSpan(minSupport=min(support, 1.0), maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), F.col("freq").alias("customers"))
