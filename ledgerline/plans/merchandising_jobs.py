"""What to do with baskets and their rules: repair exports, recommend items, test rules, compare departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.operators import events, mining, sequences
from ledgerline.sources.sinks import write_lines, write_table
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import read_table

#: Between tokens of a line that is to be repaired: spaces, tabs and no-break spaces.
BLANKS = "[ \t ]+"


@F.pandas_udf(T.StringType())
def composed(values):
    """Text in lower case and Unicode composed form, which Spark has no function for."""
    return values.str.lower().str.normalize("NFC")


def repair_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tokens of each line as catalog codes in ``items``, and those without one in ``unknown``.

    ``lines`` has ``line_id, value``, ``catalog`` the column ``item_code``. Case, accents'
    form and extra blanks make no difference. If several codes match, one equal to
    the token wins, else the first by code point. Both lists are sorted, without repeats.
    """
    split = F.array_distinct(F.array_remove(F.split("value", BLANKS), ""))
    tokens = cut_lineage(lines.select("line_id", F.explode_outer(split).alias("token")).distinct())
    codes = catalog.select("item_code").where("item_code is not null").distinct().withColumn("form", composed("item_code"))
    # Each distinct token is looked up once, however many lines hold it.
    known = tokens.select("token").where("token is not null").distinct().withColumn("form", composed("token")).join(codes, "form")
    known = known.groupBy("token").agg(F.coalesce(F.max(F.when(F.col("item_code") == F.col("token"), F.col("item_code"))),
                                                  F.min("item_code")).alias("item"))
    return (tokens.join(known, "token", "left").groupBy("line_id")
            .agg(F.array_sort(F.collect_set("item")).alias("items"),
                 F.array_sort(F.collect_set(F.when(F.col("item").isNull(), F.col("token")))).alias("unknown")))


def repair_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the basket exports with catalog codes; unknown tokens go to a quarantine table."""
    repaired = cut_lineage(repair_lines(read_table(spark, tables_dir, "basket_lines").select("line_id", "value"),
                                        read_table(spark, tables_dir, "item_catalog")))
    out = new_run_dir(spark, "repaired-baskets")
    write_lines(repaired.select(F.array_join("items", " ").alias("line")), f"{out}/lines")
    write_table(repaired.select("line_id", F.explode("unknown").alias("token")), f"{out}/quarantine")
    return repaired


def _scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.bought(read_table(spark, tables_dir, "purchase_events"))


def department_pairs(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Support, confidence and lift between every two departments that a basket holds together.

    Baskets without any department still count as baskets.
    """
    departments = catalog.where("department is not null").select(F.col("item_code").alias("item"), "department")
    baskets = scans.select("basket_id").distinct().count()
    # Items are looked up once each; a basket then holds each department once.
    held = scans.select("basket_id", "item").distinct().join(departments, "item").select("basket_id", "department").distinct()
    sets = cut_lineage(held.groupBy("basket_id").agg(F.collect_list("department").alias("departments")))
    single = sets.select(F.explode("departments").alias("department")).groupBy("department").count()
    pairs = (sets.select(F.explode("departments").alias("antecedent"), "departments")
             .select("antecedent", F.explode("departments").alias("consequent")).where("antecedent != consequent")
             .groupBy("antecedent", "consequent").agg(F.count("*").alias("baskets")))
    total = F.lit(float(max(baskets, 1)))
    return (pairs.join(single.select(F.col("department").alias("antecedent"), F.col("count").alias("_a")), "antecedent")
            .join(single.select(F.col("department").alias("consequent"), F.col("count").alias("_c")), "consequent")
            .select("antecedent", "consequent", "baskets", (F.col("baskets") / total).alias("support"),
                    (F.col("baskets") / F.col("_a")).alias("confidence"),
                    ((F.col("baskets") / F.col("_a")) / (F.col("_c") / total)).alias("lift")))


def basket_rules_per_department_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How departments sell together over all checkout baskets."""
    return department_pairs(_scans(spark, tables_dir), read_table(spark, tables_dir, "item_catalog"))



def backtest_basket_rules(spark: SparkSession, tables_dir: str, later_from: str = "2026-03-01", min_support: float = 0.01,
                          min_confidence: float = 0.5) -> DataFrame:
    """Rules from baskets before ``later_from``, and how often they hold from then on.

    Later baskets are only extended along the itemsets of the rules, so their
    number, not that of all rules times all baskets, sets the work.
    """
    baskets = cut_lineage(events.checkout_baskets(read_table(spark, tables_dir, "purchase_events")).select("day", "items"))
    past, later = baskets.where(F.col("day") < later_from), baskets.where(F.col("day") >= later_from)
    itemsets = cut_lineage(mining.frequent_itemsets(past, min_support))
    rules = mining.rules_from_itemsets(itemsets, min_confidence)
    counts = cut_lineage(mining.count_itemsets(later, itemsets))
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    of = lambda name, freq: counts.select(F.col("items").alias(name), F.col("freq").alias(freq))
    return (rules.select("antecedent", "consequent", "confidence", whole.alias("_whole"))
            .join(of("antecedent", "_later"), "antecedent", "left").join(of("_whole", "_held"), "_whole", "left")
            .select("antecedent", "consequent", "confidence", F.coalesce("_later", F.lit(0)).alias("later_baskets"),
                    F.when(F.col("_later") > 0, F.coalesce("_held", F.lit(0)) / F.col("_later")).alias("later_confidence")))


def recommended_items(scans: DataFrame, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """What ``rules`` point to from what each loyalty customer has bought and doesn't have yet: ``customer_id, item, score, rank``.

    ``rules`` has ``antecedent, item, confidence``, made from ``itemsets``. A customer is one row with all they bought.
    They meet a rule through the rarest item of its antecedent only, and the row tells at once whether they have the others.
    """
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rarest = (rules.select("antecedent", F.explode("antecedent").alias("item")).distinct().join(singles, "item")
              .groupBy("antecedent").agg(F.min_by("item", F.struct("freq", "item")).alias("bought")))
    offers = cut_lineage(rules.groupBy("antecedent").agg(F.collect_list(F.struct("item", "confidence")).alias("offers")).join(rarest, "antecedent"))
    # Rules consist of frequent items, so no others matter.
    history = (scans.where("customer_id is not null").select("customer_id", "item").join(cut_lineage(singles.select("item")), "item", "left_semi")
               .groupBy("customer_id").agg(F.collect_set("item").alias("items")))
    fitting = (history.withColumn("bought", F.explode("items")).join(offers, "bought")
               .where(F.size(F.array_except("antecedent", "items")) == 0).select("customer_id", "items", F.inline("offers")))
    best = (fitting.where(~F.array_contains("items", F.col("item")))
            .groupBy("customer_id", "item").agg(F.max("confidence").alias("score")))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    return best.withColumn("rank", F.row_number().over(order)).select("customer_id", "item", "score", "rank")


def recommend_items_for_customers(spark: SparkSession, tables_dir: str, min_support: float = 0.01,
                                  min_confidence: float = 0.1) -> DataFrame:
    """Items that the rules of all baskets point to from what a loyalty customer has bought, but which they lack."""
    scans = _scans(spark, tables_dir)
    baskets = events.collect_baskets(scans.select("basket_id", "item").distinct(), ["basket_id"])
    itemsets = cut_lineage(mining.frequent_itemsets(baskets, min_support))
    rules = cut_lineage(mining.rules_from_itemsets(itemsets, min_confidence)
                        .select("antecedent", F.col("consequent")[0].alias("item"), "confidence"))
    return recommended_items(scans, itemsets, rules)


def frequent_purchase_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.5) -> DataFrame:
    """What loyalty customers buy in which order over their visits."""
    return sequences.frequent_sequences(_scans(spark, tables_dir).withColumn("day", F.to_date("ts")), min_support)


def replacements(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active items that sell with the same things as inactive ones of their department: ``delisted, replacement, likeness``.

    ``likeness`` is the cosine between how often baskets hold either item together with each third item. Items nobody
    bought are left out.
    """
    baskets = cut_lineage(events.collect_baskets(scans.select("basket_id", "item").distinct(), ["basket_id"]).select("items"))
    bought = baskets.select(F.explode("items").alias("item")).distinct()
    known = cut_lineage(catalog.where("department is not null").select(F.col("item_code").alias("item"), "department", "is_active").join(bought, "item", "left_semi"))
    # Only items with a possible replacement are paired with what they sell with.
    wanted = known.join(known.groupBy("department").agg(F.min("is_active").alias("_all"), F.max("is_active").alias("_any")).where("_any and not _all"), "department", "left_semi")
    pairs = (baskets.select(F.explode("items").alias("item"), "items").join(wanted.select("item"), "item", "left_semi")
             .select("item", F.explode("items").alias("other")).where("item != other")
             .groupBy("item", "other").agg(F.count("*").cast("double").alias("n")))
    pairs = cut_lineage(pairs.join(wanted, "item"))
    side = lambda active, name, n: pairs.where(F.col("is_active") == active).select("department", "other", F.col("item").alias(name), F.col("n").alias(n))
    products = side(False, "delisted", "_a").join(side(True, "replacement", "_b"), ["department", "other"]).groupBy("delisted", "replacement").agg(F.sum(F.col("_a") * F.col("_b")).alias("_product"))
    squares = pairs.groupBy("item").agg(F.sum(F.col("n") ** 2).alias("squares"))
    of = lambda active, name: wanted.where(F.col("is_active") == active).join(squares, "item", "left").select("department", F.col("item").alias(name), F.coalesce("squares", F.lit(0.0)).alias(f"_{name}"))
    together = pairs.select(F.col("item").alias("delisted"), F.col("other").alias("replacement"), "n")
    both = (of(False, "delisted").join(of(True, "replacement"), "department").join(products, ["delisted", "replacement"], "left").join(together, ["delisted", "replacement"], "left"))
    own = F.coalesce("n", F.lit(0.0)) ** 2
    root = F.sqrt((F.col("_delisted") - own) * (F.col("_replacement") - own))
    return both.select("delisted", "replacement", F.when(root > 0, F.least(F.coalesce("_product", F.lit(0.0)) / root, F.lit(1.0))).otherwise(0.0).alias("likeness"))


def replace_delisted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What could take the place of items that are no longer sold."""
    return replacements(_scans(spark, tables_dir), read_table(spark, tables_dir, "item_catalog"))
