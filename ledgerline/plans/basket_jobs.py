"""Basket mining jobs over the ``basket_lines`` export table.

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Every row of ``basket_lines`` is one basket, repeated
rows included, and ``N`` is the row count. Functions that also write output
put it in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import text
from ledgerline.functions.tokens import (
    clean_basket,
    has_empty_token,
    has_repeated_token,
    split_tokens,
)
from ledgerline.operators import baskets as ops
from ledgerline.operators import mining
from ledgerline.sources.sinks import write_lines, write_table
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import read_table



def line_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean basket per ``basket_lines`` row: ``line_id, items``."""
    return ops.clean_lines(read_table(spark, tables_dir, "basket_lines").select("line_id", "value"))


def parse_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of every line, split exactly on single spaces."""
    return ops.parse_lines(read_table(spark, tables_dir, "basket_lines").select("line_id", "value"))


def clean_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean baskets, ready for mining."""
    return line_baskets(spark, tables_dir)


def validate_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine lines that mining would reject or alter, with their reasons.

    The flagged lines are written to a quarantine table, which is read back.
    """
    lines = read_table(spark, tables_dir, "basket_lines").select("line_id", "value")
    catalog = read_table(spark, tables_dir, "item_catalog").select("item_code")
    problems = ops.line_problems(lines, catalog)
    path = f"{new_run_dir(spark, 'basket-quarantine')}/quarantine"
    write_table(problems, path)
    return spark.read.parquet(path)


def basket_item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets per item token and its support share."""
    baskets = line_baskets(spark, tables_dir)
    return ops.item_support(baskets, baskets.count())


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of basket sizes, empty baskets included."""
    baskets = line_baskets(spark, tables_dir)
    return ops.size_histogram(baskets, baskets.count())


def frequent_itemsets_at(spark: SparkSession, tables_dir: str, min_support: float) -> DataFrame:
    return mining.frequent_itemsets(line_baskets(spark, tables_dir), min_support)


def frequent_itemsets_half(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All frequent itemsets at support 0.5, the basket job's setting."""
    return frequent_itemsets_at(spark, tables_dir, 0.5)


def frequent_itemsets_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All frequent itemsets at support 0.01, the depth analysts mine at."""
    return frequent_itemsets_at(spark, tables_dir, 0.01)


def rules_at(spark: SparkSession, tables_dir: str, min_support: float, min_confidence: float) -> DataFrame:
    return mining.association_rules(line_baskets(spark, tables_dir), min_support, min_confidence)


def association_rules_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at support 0.5 and confidence 0.5."""
    return rules_at(spark, tables_dir, 0.5, 0.5).select("antecedent", "consequent", "confidence")


def association_rules_80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at support 0.5 and confidence 0.8 (a ratio of exactly 0.8 is kept)."""
    return rules_at(spark, tables_dir, 0.5, 0.8).select("antecedent", "consequent", "confidence")


def association_rules_with_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at support 0.01 and confidence 0.1 with support and lift."""
    return rules_at(spark, tables_dir, 0.01, 0.1).select(
        "antecedent", "consequent", "confidence", "support", "lift")


def top_rules_by_lift(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` strongest rules by lift at support 0.01 and confidence 0.1.

    Ties fall to confidence, then the antecedent joined by commas, then the
    consequent. Spark answers ``orderBy(...).limit(k)`` with a per-partition
    top-k and a merge of those, so only ``k`` rows per partition move.
    """
    rules = rules_at(spark, tables_dir, 0.01, 0.1)
    order = [F.col("lift").desc(), F.col("confidence").desc(),
             F.array_join("antecedent", ",").asc(), F.col("consequent")[0].asc()]
    top = rules.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedent", "consequent", "confidence", "lift")


def maximal_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets at support 0.01 with no frequent proper superset."""
    return mining.maximal_itemsets(frequent_itemsets_at(spark, tables_dir, 0.01))


def item_pair_cooccurrence(spark: SparkSession, tables_dir: str, min_baskets: int = 50) -> DataFrame:
    """Pairs of items held together by at least ``min_baskets`` baskets.

    Pairs are counted by the level-wise miner stopped at size two, so only
    items that themselves reach ``min_baskets`` are ever paired.
    """
    baskets = line_baskets(spark, tables_dir)
    n = baskets.count()
    thresholds = spark.createDataFrame([(n, min_baskets)], "n long, min_count long")
    found = mining.grouped_frequent_itemsets(baskets, 0.0, items="items", max_size=2, thresholds=thresholds)
    singles = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq"))
    pairs = found.where(F.size("items") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), F.col("freq").alias("n_ab"))
    a = singles.select(F.col("item").alias("item_a"), F.col("freq").alias("n_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("freq").alias("n_b"))
    nd = F.lit(float(n))
    return (pairs.join(a, "item_a").join(b, "item_b")
            .select("item_a", "item_b", "n_ab", "n_a", "n_b",
                    (F.col("n_ab") / nd).alias("support"),
                    (F.col("n_ab") / F.col("n_a")).alias("conf_ab"),
                    (F.col("n_ab") / F.col("n_b")).alias("conf_ba"),
                    (F.col("n_ab") * nd / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(text.itemset_line("items", "freq").alias("line"))


def format_itemset_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The support-0.5 itemsets as printed lines, also written as a text output."""
    lines = itemset_lines(frequent_itemsets_half(spark, tables_dir))
    path = f"{new_run_dir(spark, 'itemset-lines')}/itemsets"
    write_lines(lines, path)
    return spark.read.option("lineSep", "\n").schema("line string").text(path)


RULE_STYLES = {"tab": text.rule_line_tab, "arrow": text.rule_line_arrow}


def mine_basket_lines(lines: DataFrame, min_support: float, min_confidence: float,
                      style: str = "tab", out_dir: str | None = None) -> DataFrame:
    """The whole basket job on a DataFrame of text lines (column ``value``).

    Lines become clean baskets, one FP-growth fit finds the itemsets, rules are
    derived from them, and both are rendered as printed lines: ``kind`` is
    ``itemset`` or ``rule``. A rule's confidence is printed from the two exact
    counts behind it. Lines whose raw tokens hold a repeat or an empty token
    would fail unclean; with ``out_dir`` their number is written there as JSON
    in ``flagged_lines/``, beside the itemset and rule lines as text, from which
    the result is read back.
    """
    spark = lines.sparkSession
    raw = lines.select(split_tokens("value").alias("tokens"))
    flagged = raw.where(has_repeated_token("tokens") | has_empty_token("tokens")).agg(F.count("*").alias("flagged_lines"))

    baskets = lines.select(clean_basket("value").alias("items")).persist()
    itemsets = mining.frequent_itemsets(baskets, min_support).persist()
    rules = mining.rules_from_itemsets(itemsets, min_confidence)
    render = RULE_STYLES[style]
    item_lines = itemsets.select(F.lit("itemset").alias("kind"), text.itemset_line("items", "freq").alias("line"))
    rule_lines = rules.select(F.lit("rule").alias("kind"),
                              render("antecedent", "consequent", "freq_whole", "freq_antecedent").alias("line"))
    try:
        if out_dir is None:
            return cut_lineage(item_lines.unionByName(rule_lines))
        write_lines(item_lines, f"{out_dir}/itemsets")
        write_lines(rule_lines, f"{out_dir}/rules")
        flagged.write.json(f"{out_dir}/flagged_lines")
    finally:
        itemsets.unpersist()
        baskets.unpersist()
    reader = spark.read.option("lineSep", "\n").schema("line string")
    return (reader.text(f"{out_dir}/itemsets").select(F.lit("itemset").alias("kind"), "line")
            .unionByName(reader.text(f"{out_dir}/rules").select(F.lit("rule").alias("kind"), "line")))


def _mine_basket_table(spark: SparkSession, tables_dir: str, min_support: float, min_confidence: float,
                       style: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "basket_lines").select("value")
    return mine_basket_lines(lines, min_support, min_confidence, style,
                             out_dir=new_run_dir(spark, f"basket-job-{style}"))


def mine_basket_file_rules_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole basket job, support 0.5, confidence 0.5, tab-separated rule lines."""
    return _mine_basket_table(spark, tables_dir, 0.5, 0.5, "tab")


def mine_basket_file_rules_arrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole basket job, support 0.5, confidence 0.5, ``=>`` rule lines."""
    return _mine_basket_table(spark, tables_dir, 0.5, 0.5, "arrow")


def mine_basket_file_rules_conf80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole basket job, support 0.5, confidence 0.8, tab-separated rule lines."""
    return _mine_basket_table(spark, tables_dir, 0.5, 0.8, "tab")
