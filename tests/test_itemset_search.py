"""Top, profitable, followed and significant itemsets against plain counts over baskets made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from ledgerline.operators import itemset_search, mining, significance
from ledgerline.plans import event_jobs


def subsets(basket, least: int = 1):
    return [items for n in range(least, len(basket) + 1) for items in combinations(sorted(basket), n)]


def made_up(seed: int, n: int, items: str = "abcdefgé") -> list[list[str]]:
    """Baskets with some items bought together."""
    rng = random.Random(seed)
    return [sorted({rng.choice(items) for _ in range(rng.randrange(6))} | (set("ab") if rng.random() < 0.3 else set())) for _ in range(n)]


def test_top_itemsets_of_busy_and_quiet_groups(spark):
    stores = {1: made_up(1, 80), 2: made_up(2, 3), 3: [["x"]], 4: [sorted(f"i{n}" for n in range(30))], 5: made_up(5, 40, "abc")}
    want = {}
    for store, baskets in stores.items():
        counts = Counter(items for basket in baskets for items in subsets(basket, 2)) if store != 4 else {pair: 1 for pair in combinations(baskets[0], 2)}
        ranked = sorted(counts.items(), key=lambda x: (-x[1], len(x[0]), x[0]))[:25]
        want |= {(store, rank): (items, n) for rank, (items, n) in enumerate(ranked, 1)}
    rows = [(store, number, item) for store, baskets in stores.items() for number, basket in enumerate(baskets) for item in basket]
    table = spark.createDataFrame(rows + rows[:9] + [(1, 0, None)], "store int, basket int, item string")
    got = {(r.store, r["rank"]): (tuple(r["items"]), r.baskets) for r in itemset_search.top_itemsets(table, "store", "basket", 25).collect()}
    assert got == want
    assert itemset_search.top_itemsets(table.limit(0), "store", "basket").count() == 0


def test_profitable_itemsets(spark):
    rng = random.Random(6)
    rows = [(number, item, float(rng.choice([0, 1, 5, 40]))) for number, basket in enumerate(made_up(3, 120)) for item in basket for _ in range(rng.choice([1, 1, 2]))]
    earned: dict[int, Counter] = defaultdict(Counter)
    for basket, item, revenue in rows:
        earned[basket][item] += revenue
    sums: dict[tuple, list] = defaultdict(lambda: [0, 0.0])
    for own in earned.values():
        for items in subsets(own, 2):
            sums[items][0] += 1
            sums[items][1] += sum(own[item] for item in items)
    least = 0.05 * sum(revenue for *_, revenue in rows)
    want = {items: tuple(found) for items, found in sums.items() if found[0] >= 4 and found[1] >= least}
    table = spark.createDataFrame(rows + [(1, None, 9.0)], "basket_id int, item string, revenue double")
    got = {tuple(r["items"]): (r.baskets, r.revenue) for r in itemset_search.high_revenue_itemsets(table, 0.05, 4).collect()}
    assert got == want and len({len(items) for items in want}) > 1
    assert itemset_search.high_revenue_itemsets(table.limit(0), 0.05, 4).count() == 0


@pytest.mark.parametrize("sizes", [[60, 5, 5, 0, 40, 9, 1, 30], [4, 30, 30]])
def test_followed_itemsets_match_mining_after_each_load(spark, tmp_path, sizes):
    start, rows, counts, frequent, want, n = date(2026, 1, 1), [], Counter(), set(), set(), 0
    tables = {}
    for number, size in enumerate(sizes):
        day = start + timedelta(days=number)
        baskets = made_up(number, size, "abcdefgé" if number % 2 else "cdefgxyz")
        rows += [(day, basket) for basket in baskets]
        counts.update(items for basket in baskets for items in subsets(basket))
        n += size
        now = {items for items, found in counts.items() if found >= math.ceil(0.1 * n)}
        want |= {(day, items, "added", counts[items]) for items in now - frequent} | {(day, items, "removed", counts[items]) for items in frequent - now}
        frequent = now
        if size:
            tables[day] = now
    table = spark.createDataFrame(rows, "day date, items array<string>")
    got = [(r.day, tuple(r["items"]), r.change, r.baskets) for r in itemset_search.follow_itemsets(table, 0.1, f"{tmp_path}/now").collect()]
    assert len(got) == len(want) and set(got) == want
    stored = defaultdict(set)
    for row in spark.read.parquet(f"{tmp_path}/now").collect():
        stored[row.day].add(tuple(row["items"]))
    assert stored == tables


def exact_chance(baskets: int, holding: int, drawn: int, seen: int) -> float:
    return sum(math.comb(holding, i) * math.comb(baskets - holding, drawn - i) for i in range(seen, min(holding, drawn) + 1)) / math.comb(baskets, drawn)


def test_significant_rules_match_exact_chances(spark):
    baskets = made_up(9, 300)
    counts = Counter(items for basket in baskets for items in subsets(basket))
    counts = {items: n for items, n in counts.items() if n >= 15} | {(): 300}
    singles = [items[0] for items in counts if len(items) == 1]
    tests = sum(item not in items for items in counts if items for item in singles)
    without = lambda items, *gone: tuple(item for item in items if item not in gone)
    want = {}
    for whole in counts:
        for y in whole if len(whole) > 1 else ():
            antecedent = without(whole, y)
            p = max(exact_chance(counts[without(antecedent, z)], counts[without(whole, z)], counts[antecedent], counts[whole]) for z in antecedent)
            if tests * p <= 0.05:
                want[antecedent, y] = (round(counts[whole] / counts[antecedent], 9), round(math.log10(p), 6))
    table = spark.createDataFrame([(basket,) for basket in baskets], "items array<string>")
    found = significance.significant_rules(mining.frequent_itemsets(table, 0.05), 300).collect()
    assert {(tuple(r.antecedent), r.consequent): (round(r.confidence, 9), round(r.log10_p, 6)) for r in found} == want and want


def test_tiny_chances_stay_finite():
    tail = significance.log10_tail([10**6, 10, 10], [10**5, 5, 0], [10**5, 5, 3], [10**5, 5, 0])
    assert -200_000 < tail[0] < -100_000 and abs(tail[1] - math.log10(1 / 252)) < 1e-9 and tail[2] == 0


@pytest.mark.parametrize("n", [0, 1, 8, 300, 12_000])
def test_samples_miss_no_frequent_itemset(spark, n):
    baskets = made_up(12, n)
    counts = Counter(items for basket in baskets for items in subsets(basket))
    want = {items: found / n for items, found in counts.items() if found >= 0.05 * n}
    lines = spark.createDataFrame([(number, " ".join(basket)) for number, basket in enumerate(baskets)], "line_id long, value string")
    got = {tuple(row["items"]): row.est_support for row in event_jobs.sampled_itemsets(lines, 0.05, 0.1).collect()}
    assert got == want
    assert event_jobs.sample_fraction(10**9, 0.05, 0.5, 0.1) == 0.1
