"""Itemsets and rules against hand-worked cases and brute-force subset counts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import mining
from ledgerline.plans.basket_jobs import mine_basket_lines

# a tiny shop's baskets, worked out by hand
SHOP = ["bread milk", "bread butter milk", "bread butter", "bread butter milk jam", "milk tea", "bread butter tea"]


def _baskets(spark, lines):
    from ledgerline.operators.baskets import clean_lines

    return clean_lines(spark.createDataFrame([(v,) for v in lines], "value string"), keep=())


def brute_force(baskets: list[set], min_support: float) -> dict[tuple, int]:
    need = math.ceil(min_support * len(baskets))
    counts: Counter = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= need and need > 0 or (need == 0 and v > 0)}


def test_shop_itemsets_and_rules(spark):
    b = _baskets(spark, SHOP)
    sets = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(b, 0.5).collect()}
    assert sets == {("bread",): 5, ("butter",): 4, ("milk",): 4, ("bread", "butter"): 4, ("bread", "milk"): 3}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
             for r in mining.association_rules(b, 0.5, 0.8).collect()}
    assert rules == {(("butter",), ("bread",)): 1.0, (("bread",), ("butter",)): 0.8}
    at_half = mining.association_rules(b, 0.5, 0.5).count()
    assert at_half == 4


def test_whole_job_lines(spark):
    lines = spark.createDataFrame([(v,) for v in SHOP], "value string")
    got = sorted((r.kind, r.line) for r in mine_basket_lines(lines, 0.5, 0.5, "tab").collect())
    assert ("rule", "[milk]\t[bread]\t0.75") in got
    assert ("rule", "[bread]\t[milk]\t0.60") in got
    assert ("itemset", "[bread, butter]\t4") in got
    assert len(got) == 9


item = st.sampled_from(["a", "b", "c", "d", "e", "f", "A", "é"])
basket = st.lists(item, max_size=6).map(lambda xs: " ".join(xs))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(basket, min_size=1, max_size=25), support=st.sampled_from([0.1, 0.2, 0.34, 0.5]))
def test_both_miners_equal_brute_force(spark, lines, support):
    sets = [set(t for t in v.split(" ") if t) for v in lines]
    want = brute_force(sets, support)
    b = _baskets(spark, lines)
    fp = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(b, support).collect()}
    lw = {tuple(r["items"]): r["freq"] for r in mining.grouped_frequent_itemsets(b, support).collect()}
    assert fp == want
    assert lw == want


def test_grouped_miner_uses_each_groups_threshold(spark):
    rows = [("s1", ["a", "b"]), ("s1", ["a", "b"]), ("s1", ["a"]), ("s1", ["c"]),
            ("s2", ["c", "d"]), ("s2", ["d"])]
    df = spark.createDataFrame(rows, "g string, items array<string>")
    got = {(r.g, tuple(r["items"])): r.freq for r in mining.grouped_frequent_itemsets(df, 0.5, ["g"]).collect()}
    assert got == {("s1", ("a",)): 3, ("s1", ("b",)): 2, ("s1", ("a", "b")): 2,
                   ("s2", ("c",)): 1, ("s2", ("d",)): 2, ("s2", ("c", "d")): 1}
    rules = mining.rules_from_itemsets(mining.grouped_frequent_itemsets(df, 0.5, ["g"]), 0.6, ["g"])
    got_rules = {(r.g, tuple(r.antecedent), tuple(r.consequent)) for r in rules.collect()}
    assert got_rules == {("s1", ("b",), ("a",)), ("s1", ("a",), ("b",)), ("s2", ("c",), ("d",))}


def test_maximal_itemsets(spark):
    df = spark.createDataFrame([(["a"], 3), (["b"], 2), (["c"], 2), (["a", "b"], 2)], "items array<string>, freq long")
    got = {tuple(r["items"]) for r in mining.maximal_itemsets(df).collect()}
    assert got == {("c",), ("a", "b")}


def test_empty_baskets_count_toward_n(spark):
    b = _baskets(spark, ["a", "", "   ", "a b"])
    got = {tuple(r["items"]): r.freq for r in mining.frequent_itemsets(b, 0.5).collect()}
    assert got == {("a",): 2}
    assert mining.grouped_frequent_itemsets(b, 0.5).where(F.size("items") == 1).count() == 1


def test_counts_of_given_itemsets_match_the_miner(spark):
    b = _baskets(spark, ["a b c", "a b", "b c", "a c d", "", "d"])
    mined = mining.frequent_itemsets(b, 1 / 6)
    want = {tuple(r["items"]): r.freq for r in mined.collect()}
    got = {tuple(r["items"]): r.freq for r in mining.count_itemsets(b, mined).collect()}
    assert got == want and ("a", "b", "c") in got
