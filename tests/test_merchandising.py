"""Department pairs, repaired lines, tested rules and recommendations against plain computations."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import merchandising_jobs as jobs
from ledgerline.plans.reference_sql import sql_text
from ledgerline.sources.tables import read_table
from rows import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_department_pairs_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.basket_rules_per_department_pair(spark, tables), sql_text("department_pairs"), tables,
                     ("purchase_events", "item_catalog"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replacements_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.replace_delisted_items(spark, tables), sql_text("likeness_of_replacements"), tables, ("purchase_events", "item_catalog"))


def test_repaired_lines_use_catalog_codes(spark):
    """Lines are made up for the test."""
    catalog = spark.createDataFrame([("café",), ("Tea",), ("tea",), ("milk",)], "item_code string")
    decomposed = unicodedata.normalize("NFD", "CAFÉ")
    lines = spark.createDataFrame([(1, f" {decomposed}\t milk milk"), (2, ""), (3, "  "), (4, "TEA tea sku_1 Sku_1"), (4, "TEA tea sku_1 Sku_1"), (5, "Tea")],
                                  "line_id long, value string")
    got = {r.line_id: (r["items"], r.unknown) for r in jobs.repair_lines(lines, catalog).collect()}
    assert got == {1: (["café", "milk"], []), 2: ([], []), 3: ([], []), 4: (["Tea", "tea"], ["Sku_1", "sku_1"]), 5: (["Tea"], [])}


def _baskets(spark, tables):
    scans = read_table(spark, tables, "purchase_events").where("item is not null and qty > 0")
    rows = scans.groupBy("basket_id").agg(F.collect_set("item").alias("items"), F.to_date(F.min("ts")).alias("day")).collect()
    return [(frozenset(r["items"]), str(r.day)) for r in rows], scans


def _rules(baskets, min_support, min_confidence):
    """Rules by listing pairs upwards; plain, for small tables only."""
    least = math.ceil(min_support * len(baskets))
    freq = {frozenset([i]): n for i, n in Counter(i for b in baskets for i in b).items() if n >= least}
    level = list(freq)
    while level:
        found = Counter()
        singles = {i for s in level for i in s}
        for basket in baskets:
            own = [s for s in level if s <= basket]
            found.update({s | {i} for s in own for i in basket & singles if i not in s})
        level = [s for s, n in found.items() if n >= least]
        freq.update({s: found[s] for s in level})
    return {(tuple(sorted(s - {y})), y): freq[s] / freq[s - {y}] for s in freq if len(s) > 1 for y in s
            if freq[s] / freq[s - {y}] >= min_confidence}


def test_backtested_rules_match_plain_counts(spark, tiny_tables):
    baskets, _ = _baskets(spark, tiny_tables)
    past, later = [b for b, day in baskets if day < "2026-03-01"], [b for b, day in baskets if day >= "2026-03-01"]
    want = {}
    for (antecedent, y), confidence in _rules(past, 0.05, 0.5).items():
        holding = [b for b in later if set(antecedent) <= b]
        want[antecedent, y] = (round(confidence, 9), len(holding), round(sum(y in b for b in holding) / len(holding), 9) if holding else None)
    rows = jobs.backtest_basket_rules(spark, tiny_tables, min_support=0.05).collect()
    got = {(tuple(r.antecedent), r.consequent[0]): (round(r.confidence, 9), r.later_baskets, None if r.later_confidence is None else round(r.later_confidence, 9))
           for r in rows}
    assert got == want and want


def test_recommendations_match_plain_rules(spark, tiny_tables):
    baskets, scans = _baskets(spark, tiny_tables)
    rules = _rules([b for b, _ in baskets], 0.05, 0.1)
    history = defaultdict(set)
    for row in scans.where("customer_id is not null").select("customer_id", "item").distinct().collect():
        history[row.customer_id].add(row["item"])
    want = {}
    for customer, bought in history.items():
        best = {}
        for (antecedent, y), confidence in rules.items():
            if y not in bought and set(antecedent) <= bought:
                best[y] = max(best.get(y, 0), confidence)
        for rank, (score, y) in enumerate(sorted((-c, y) for y, c in best.items()), 1):
            want[customer, y] = (round(-score, 9), rank)
    rows = jobs.recommend_items_for_customers(spark, tiny_tables, min_support=0.05).collect()
    assert {(r.customer_id, r["item"]): (round(r.score, 9), r["rank"]) for r in rows} == want


def test_recommendations_shuffle_customers_not_the_rules_they_meet(spark, tiny_tables):
    plan = jobs.recommend_items_for_customers(spark, tiny_tables, min_support=0.05)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and {re.sub(r"#\w+", "", key) for key in keys} == {"customer_id"}
