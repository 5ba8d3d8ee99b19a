"""Basket preparation and profiling over basket text lines.

Every row of the input is a basket, repeated rows included, so the basket
count ``N`` is the row count. All operators here are narrow projections or a
single aggregation with map-side partial counts, which keeps hot items (one
item may sit in a third of all baskets) from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.tokens import (
    basket_items,
    has_empty_token,
    has_nonempty_token,
    has_repeated_token,
    split_tokens,
)


def parse_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with its raw ``items`` tokens, empty and repeated ones kept."""
    return lines.select(*keep, split_tokens(value).alias("items"))


def clean_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with its basket: distinct non-empty tokens, sorted."""
    return lines.select(*keep, basket_items(split_tokens(value)).alias("items"))


def item_support(baskets: DataFrame, n_baskets: int, items: str = "items") -> DataFrame:
    """Per item: number of baskets holding it and its share of all baskets."""
    return (baskets.select(F.explode(items).alias("item"))
            .groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
            .select("item", "baskets", (F.col("baskets") / F.lit(float(n_baskets))).alias("support")))


def size_histogram(baskets: DataFrame, n_baskets: int, items: str = "items") -> DataFrame:
    """Per basket size (0 included): number of baskets and their share."""
    return (baskets.groupBy(F.size(items).cast("int").alias("size"))
            .agg(F.count(F.lit(1)).alias("baskets"))
            .select("size", "baskets", (F.col("baskets") / F.lit(float(n_baskets))).alias("share")))


def line_problems(lines: DataFrame, catalog_codes: DataFrame, value: str = "value",
                  line_id: str = "line_id", code: str = "item_code") -> DataFrame:
    """Lines that mining would reject or silently alter, one row per (line, reason).

    Reasons: ``empty`` (no non-empty token), ``empty_token`` (an empty token
    next to real ones), ``repeated_item`` (a token twice), ``unknown_item``
    (a non-empty token missing from the catalog, compared byte for byte) and
    ``duplicate_row`` (the line id occurs in more than one row).
    """
    tokens = lines.select(F.col(line_id).alias("line_id"), split_tokens(value).alias("tokens"))
    nonempty = has_nonempty_token("tokens")
    per_row = tokens.select(
        "line_id",
        F.filter(
            F.array(
                F.when(~nonempty, F.lit("empty")),
                F.when(nonempty & has_empty_token("tokens"), F.lit("empty_token")),
                F.when(has_repeated_token("tokens"), F.lit("repeated_item")),
            ),
            lambda r: r.isNotNull(),
        ).alias("reasons"),
    ).select("line_id", F.explode("reasons").alias("reason"))

    codes = catalog_codes.select(F.col(code).alias("token")).where(F.col("token").isNotNull())
    unknown = (tokens.select("line_id", F.explode(F.array_distinct("tokens")).alias("token"))
               .where(F.col("token") != "")
               .join(codes, "token", "left_anti")
               .select("line_id", F.lit("unknown_item").alias("reason")))

    duplicate = (lines.groupBy(F.col(line_id).alias("line_id")).count()
                 .where(F.col("count") > 1)
                 .select("line_id", F.lit("duplicate_row").alias("reason")))

    return per_row.unionByName(unknown).unionByName(duplicate).distinct()
