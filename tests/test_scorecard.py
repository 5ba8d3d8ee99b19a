"""Calibrated probabilities and scorecards against their definitions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.operators import scorecard
from ledgerline.plans import loan_jobs, loan_scoring_jobs


def rising_fit(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Least-squares rising fit, by its definition over all stretches."""
    mean = lambda a, b: (y[a:b + 1] * w[a:b + 1]).sum() / w[a:b + 1].sum()
    n = len(y)
    return np.array([max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)])


def test_bins_are_the_best_monotone_fit():
    rng = np.random.default_rng(2)
    for _ in range(60):
        loans = rng.integers(1, 30, rng.integers(1, 12))
        approved = rng.binomial(loans, rng.random(len(loans)))
        y = approved / loans
        up, down = rising_fit(y, loans), -rising_fit(-y, loans)
        want = up if (loans * (y - up) ** 2).sum() <= (loans * (y - down) ** 2).sum() + 1e-12 else down
        bins = scorecard.monotone_bins(scorecard.Bin(float(i), int(n), int(a)) for i, (n, a) in enumerate(zip(loans, approved)))
        got = [bin.approved / bin.loans for i in range(len(loans)) for bin in [next(b for b in bins if i <= b.up_to)]]
        assert np.allclose(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorecard_follows_its_definition(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = loan_jobs.train_test(loan_jobs.encoded_loans(spark, tables))[0].toPandas()
    card = loan_scoring_jobs.build_loan_scorecard(spark, tables).collect()
    by_feature = defaultdict(list)
    for row in card:
        by_feature[row.feature].append(row)
    base = by_feature.pop("base")[0]
    y = rows["outcome"].to_numpy()
    assert (base.up_to, base.loans, base.approved) == (None, len(y), y.sum())
    odds = lambda good, n: (good + 0.5) / (n - good + 0.5)
    log_odds, evidence, weights = np.full(len(y), base.points), {}, {}
    for column, name in loan_scoring_jobs.FEATURES.items():
        bins, values = sorted(by_feature[name], key=lambda row: row.up_to), rows[column].to_numpy(float)
        ends = np.sort(values)
        assert {row.up_to for row in bins} <= {ends[math.ceil(k * len(ends) / 20) - 1] for k in range(1, 21)} and bins[-1].up_to == ends[-1]
        place = np.searchsorted([row.up_to for row in bins], values)
        assert Counter(place.tolist()) == {i: row.loans for i, row in enumerate(bins)}
        assert [int(y[place == i].sum()) for i in range(len(bins))] == [row.approved for row in bins]
        woe = np.array([math.log(odds(row.approved, row.loans) / odds(base.approved, base.loans)) for row in bins])
        points = np.array([row.points for row in bins])
        evidence[name], weights[name] = woe[place], (points @ woe) / (woe @ woe) if woe.any() else 0.0
        assert np.allclose(points, weights[name] * woe)
        log_odds += points[place]
    error = 1 / (1 + np.exp(-log_odds * math.log(2) / 20)) - y
    assert abs(error.mean()) < 1e-6
    for name, own in evidence.items():  # nothing is gained by changing a weight
        assert abs((error * own).mean() + 0.01 * own.var(ddof=1) * weights[name] * math.log(2) / 20) < 1e-5


def test_calibrated_probabilities_hold(spark, small_tables):
    rows = loan_scoring_jobs.calibrate_loan_scores(spark, small_tables).toPandas()
    assert set(rows["model"]) == {"random_forest", "linear_svm"} and set(rows["part"]) == {"calibrate", "test"}
    for _, own in rows.groupby("model"):
        fitted, test = own[own["part"] == "calibrate"], own[own["part"] == "test"]
        scores = fitted.groupby("score")["outcome"].agg(["mean", "count"])
        want = rising_fit(scores["mean"].to_numpy(), scores["count"].to_numpy())
        assert np.allclose(fitted.sort_values("score")["probability"], np.repeat(want, scores["count"]))
        assert np.allclose(test["probability"], np.interp(test["score"], scores.index, want))
        assert ((test["probability"] > 0.5) == test["outcome"]).mean() >= max(test["outcome"].mean(), 1 - test["outcome"].mean())
