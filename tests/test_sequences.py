"""Purchase sequences against a plain search, on histories made up for the test."""

from __future__ import annotations

import math
import random
from itertools import chain, combinations

import pytest

from ledgerline.operators.sequences import frequent_sequences


def histories(seed: int) -> dict[int, list[frozenset]]:
    rng = random.Random(seed)
    return {customer: [frozenset(rng.sample("abcdé", rng.randrange(1, 4))) for _ in range(rng.randrange(1, 6))] for customer in range(9)}


def supports(visits: list[frozenset], sequence: tuple) -> bool:
    rest = iter(visits)
    return all(any(set(items) <= visit for visit in rest) for items in sequence)


def plain_sequences(visits: dict[int, list[frozenset]], least: int) -> dict[tuple, int]:
    """Every frequent sequence, by adding one set after another to frequent ones."""
    items = sorted({item for own in visits.values() for visit in own for item in visit})
    sets = list(chain.from_iterable(combinations(items, n) for n in range(1, len(items) + 1)))
    found, level = {}, [()]
    while level:
        longer = [(*sequence, items) for sequence in level for items in sets]
        counts = {sequence: sum(supports(own, sequence) for own in visits.values()) for sequence in longer}
        level = [sequence for sequence, n in counts.items() if n >= least]
        found.update({sequence: counts[sequence] for sequence in level})
    return found


@pytest.mark.parametrize("seed,support", [(1, 0.5), (2, 0.3), (3, 1.0)])
def test_sequences_match_a_plain_search(spark, seed, support):
    visits = histories(seed)
    rows = [(customer, day, item, "x") for customer, own in visits.items() for day, visit in enumerate(own) for item in visit]
    rows += rows[:5] + [(None, 1, "a", "x"), (1, 1, None, "x"), (50, 1, "rare", "x")]
    table = spark.createDataFrame(rows, "customer_id long, day int, item string, customer string").repartition(3)
    got = {tuple(tuple(items) for items in row.sequence): row.customers for row in frequent_sequences(table, support).collect()}
    assert got == plain_sequences(visits, math.ceil(support * 10))


def test_long_histories_keep_long_sequences(spark):
    """A customer of this made-up table buys the same thing on 13 days."""
    table = spark.createDataFrame([(1, day, "tea") for day in range(13)], "customer_id long, day int, item string")
    assert sorted(len(row.sequence) for row in frequent_sequences(table, 0.5).collect()) == list(range(1, 14))
    assert frequent_sequences(table.limit(0), 0.5).count() == 0
