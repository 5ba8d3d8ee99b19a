"""Audited, retrained and filled loan models against plain computations over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerline.operators import distributions
from ledgerline.plans import change_jobs, loan_jobs, loan_monitoring_jobs, loan_scoring_jobs
from ledgerline.operators import loans as ops

NAMES = list(ops.FEATURES)


def probabilities(rows: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    """P(approved) by Newton steps on the penalised log-loss."""
    x = np.c_[np.ones(len(train)), train[NAMES].to_numpy(float)]
    y, penalty, w = train["outcome"].to_numpy(float), np.r_[0, 0.01 * x[:, 1:].var(0, ddof=1)], np.zeros(7)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * w)
    return 1 / (1 + np.exp(-np.c_[np.ones(len(rows)), rows[NAMES].to_numpy(float)] @ w))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_plain_shares(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    train, test = (side.toPandas() for side in loan_jobs.train_test(ops.encode(ops.drop_incomplete(loan_jobs.raw_loans(spark, tables)), keep_raw=True)))
    test["p"] = probabilities(test, train)
    got = {(r.attribute, r.value): r for r in loan_monitoring_jobs.audit_loan_model_by_group(spark, tables).collect()}
    seen = 0
    for name in loan_monitoring_jobs.AUDITED:
        for value, own in test.groupby(test["raw"].map(lambda raw: raw[name])):
            row, seen = got[name, value], seen + 1
            assert (row.loans, row.approved_share) == (len(own), pytest.approx(own["outcome"].mean()))
            assert row.mean_probability == pytest.approx(own["p"].mean(), abs=1e-3)
            assert (own["p"] > 0.501).mean() <= row.predicted_share <= (own["p"] > 0.499).mean()
    assert seen == len(got)


def test_retrained_model_is_compared_on_merged_loans(spark, small_tables):
    sides = [[side.toPandas() for side in loan_jobs.train_test(ops.encode_complete(raw))]
             for raw in (loan_jobs.raw_loans(spark, small_tables), change_jobs.upsert_loan_updates(spark, small_tables))]
    test = sides[1][1]
    got = {r.model: r for r in loan_monitoring_jobs.retrain_loans_after_updates(spark, small_tables).collect()}
    for name, (train, _) in zip(("current", "retrained"), sides):
        p = probabilities(test, train)
        assert got[name].test_rows == len(test) and got[name].brier == pytest.approx(((p - test["outcome"]) ** 2).mean(), abs=1e-4)
        assert got[name].accuracy == pytest.approx(((p > 0.5) == test["outcome"]).mean(), abs=0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_take_the_training_median(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    train = loan_jobs.train_test(loan_jobs.encoded_loans(spark, tables))[0].toPandas()
    raw = loan_jobs.raw_loans(spark, tables).toPandas()
    raw = raw[raw.isna().any(axis=1)]
    rows = pd.DataFrame({"gender": raw["gender"].eq("Male").where(raw["gender"].notna()), "married": raw["married"].eq("Yes").where(raw["married"].notna()),
                         "education": raw["education"].eq("Graduate").where(raw["education"].notna()), "applicantIncome": raw["applicant_income"],
                         "loanAmount": raw["loan_amount"], "creditHistory": raw["credit_history"]}).astype(float)
    filled = [tuple(loan_scoring_jobs.FEATURES[name] for name in NAMES if np.isnan(row[name])) for _, row in rows.iterrows()]
    p = probabilities(rows.fillna(train[NAMES].median()), train)
    got = loan_scoring_jobs.score_incomplete_loans(spark, tables).collect()
    key = lambda row: (row[0], row[1], round(row[2], 2))
    want = sorted(zip(raw["loan_id"], filled, p), key=key)
    found = sorted(((r.loan_id, tuple(r.filled), r.probability) for r in got), key=key)
    assert [row[:2] for row in found] == [row[:2] for row in want]
    assert np.allclose([row[2] for row in found], [row[2] for row in want], atol=2e-2) and abs(np.mean([row[2] for row in found]) - p.mean()) < 1e-3


def test_medians_are_exact(spark):
    rows = [("even", v) for v in (1.0, 2.0, 5.0, 5.0, 9.0, 1.0)] + [("odd", v) for v in (3.0, 3.0, 7.0)] + [("one", -1.5)]
    table = spark.createDataFrame(rows, "feature string, value double")
    assert {r.feature: r.median for r in distributions.medians(table, "feature", "value").collect()} == {"even": 3.5, "odd": 3.0, "one": -1.5}
