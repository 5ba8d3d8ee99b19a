"""Loan preparation and models: hand-worked rows, split laws and independent solves."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import classify
from ledgerline.operators import loans as ops
from ledgerline.plans import loan_jobs
from ledgerline.sources.tables import bind_by_position

SCHEMA = ("loan_id string, gender string, married string, dependents string, education string, "
          "self_employed string, applicant_income double, coapplicant_income double, loan_amount double, "
          "loan_amount_term double, credit_history int, property_area string, loan_status string")

# made-up applications covering exact, variant and incomplete values
ROWS = [
    ("L1", "Male", "No", "0", "Graduate", "No", 5000.0, 0.0, 120.0, 360.0, 1, "Urban", "Y"),
    ("L2", "Female", "Yes", "1", "Not Graduate", "No", 3000.0, 0.0, 66.0, 360.0, 0, "Rural", "N"),
    ("L3", "male", "Yes ", "0", "", "No", 2500.0, 0.0, 80.0, 360.0, 1, "Urban", "y"),
    ("L4", "Male", "Yes", None, "Graduate", "No", 4000.0, 0.0, 90.0, 360.0, 1, "Urban", "Y"),
    ("L5", "Male", "Yes", "0", "Graduate", "No", 4000.0, 0.0, float("nan"), 360.0, 1, "Urban", "Y"),
    ("L6", "Male", "Yes", "NaN", "Graduate", "No", 4000.0, 0.0, 90.0, 360.0, 1, "Urban", "Y"),
    ("L6", "Male", "Yes", "NaN", "Graduate", "No", 4000.0, 0.0, 90.0, 360.0, 1, "Urban", "Y"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_encoding_by_hand(raw):
    got = sorted(tuple(r) for r in ops.encode_complete(raw).collect())
    assert got == [
        ("L1", 1, 0, 1, 5000.0, 120.0, 1, 1),
        ("L2", 0, 1, 0, 3000.0, 66.0, 0, 0),
        ("L3", 0, 0, 0, 2500.0, 80.0, 1, 0),
        ("L6", 1, 1, 1, 4000.0, 90.0, 1, 1),
        ("L6", 1, 1, 1, 4000.0, 90.0, 1, 1),
    ]
    swapped = {r.loanID: (r.married, r.education) for r in ops.encode_complete(raw, True).collect()}
    assert swapped["L1"] == (1, 0)


def test_binding_refuses_narrow_tables(spark):
    with pytest.raises(ValueError):
        bind_by_position(spark.createDataFrame([("a", "b")], "x string, y string"))


def test_null_report_counts(raw):
    got = {r.column_name: (r.nulls, r.nans, r.rows) for r in ops.null_report(raw).collect()}
    assert got["dependents"] == (1, 0, 7)
    assert got["loan_amount"] == (0, 1, 7)
    assert got["*"] == (2, 0, 7)
    assert len(got) == 14


def test_loan_problems(raw):
    got = {(r.loan_id, r.reason) for r in ops.loan_problems(raw).collect()}
    assert ("L3", "variant_gender") in got and ("L3", "variant_married") in got
    assert ("L3", "variant_education") in got and ("L3", "variant_loan_status") in got
    assert ("L4", "null_dependents") in got and ("L5", "nan_loan_amount") in got
    assert ("L6", "duplicate_row") in got
    assert not any(lid == "L1" for lid, _ in got)
    hashes = {r.row_hash for r in ops.loan_problems(raw).where(F.col("loan_id") == "L6").collect()}
    assert len(hashes) == 1


def test_keyed_split_laws(spark, small_tables):
    enc = loan_jobs.encoded_loans(spark, small_tables)
    a = {(r.loanID, r.split) for r in ops.with_split(enc).collect()}
    b = {(r.loanID, r.split) for r in ops.with_split(enc.repartition(7)).collect()}
    assert a == b
    sides = {}
    for lid, side in a:
        sides.setdefault(lid, set()).add(side)
    assert all(len(s) == 1 for s in sides.values())
    train, test = loan_jobs.train_test(enc)
    assert train.count() + test.count() == enc.count()
    assert train.join(test, "loanID").count() == 0


def _newton_logistic(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Minimise mean log-loss + reg/2 * sum((sd_j * w_j)^2) with an unpenalised intercept."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    keep = sd > 0
    xs = np.hstack([x[:, keep], np.ones((n, 1))])
    pen = np.concatenate([reg * sd[keep] ** 2, [0.0]])
    w = np.zeros(xs.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(xs @ w)))
        grad = xs.T @ (p - y) / n + pen * w
        hess = (xs.T * (p * (1 - p))) @ xs / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    full = np.zeros(d)
    full[keep] = w[:-1]
    return full, w[-1]


def test_logistic_matches_an_independent_solve(spark, small_tables):
    fitted = loan_jobs.fit_on_training_split(spark, small_tables, "logistic")
    pdf = fitted.train.toPandas()
    x = pdf[list(ops.FEATURES)].to_numpy(dtype=float)
    y = pdf["outcome"].to_numpy(dtype=float)
    w, b = _newton_logistic(x, y, 0.01)
    got = {r.term: r.coefficient for r in classify.coefficients(spark, fitted.model).collect()}
    for name, want in zip(ops.FEATURES, w):
        assert got[name] == pytest.approx(want, rel=1e-3, abs=1e-7), name
    assert got["intercept"] == pytest.approx(b, rel=1e-3, abs=1e-6)
    # held-out predictions agree with the solve except within 0.001 of the boundary
    test = fitted.test.toPandas()
    p = 1 / (1 + np.exp(-(test[list(ops.FEATURES)].to_numpy(dtype=float) @ w + b)))
    scored = classify.score(fitted.model, fitted.test).toPandas()
    assert np.all(np.abs(scored["probability"].to_numpy() - p) < 1e-3)


def test_models_beat_the_majority_class(spark, small_tables):
    fitted = loan_jobs.fit_on_training_split(spark, small_tables, "random_forest")
    test = fitted.test
    majority = max(test.where(F.col("outcome") == 1).count(), test.where(F.col("outcome") == 0).count()) / test.count()
    for name in ("logistic", "random_forest", "linear_svm"):
        scored = classify.score(classify.fit(fitted.train, name), test)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("outcome")).cast("double"))).first()[0]
        assert acc >= majority, name
        if name == "random_forest":
            assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
        if name == "linear_svm":
            assert scored.where((F.col("margin") > 0) != (F.col("prediction") == 1.0)).count() == 0


def test_svm_margin_is_the_linear_score(spark, small_tables):
    fitted = loan_jobs.fit_on_training_split(spark, small_tables, "linear_svm")
    clf = fitted.model.stages[-1]
    w = clf.coefficients.toArray()
    scored = classify.score(fitted.model, fitted.test).toPandas()
    x = scored[list(ops.FEATURES)].to_numpy(dtype=float)
    assert np.allclose(scored["margin"].to_numpy(), x @ w + clf.intercept, rtol=1e-9, atol=1e-9)


def test_accuracy_of_an_empty_split_is_nan(spark):
    empty = spark.createDataFrame([], "outcome int, prediction double")
    row = classify.accuracy(empty).first()
    assert math.isnan(row.accuracy) and row.test_rows == 0


def test_cross_validation_folds(spark, small_tables):
    got = {r.reg: r.mean_accuracy for r in loan_jobs.tune_logistic_reg_param(spark, small_tables).collect()}
    assert set(got) == {0.0, 0.001, 0.01, 0.1, 1.0}
    assert all(0.5 < v <= 1.0 for v in got.values())


def test_whole_job_exports(spark, small_tables):
    from ledgerline.sources.storage import new_run_dir

    raw = loan_jobs.raw_loans(spark, small_tables)
    out = new_run_dir(spark, "test-assess")
    result = loan_jobs.assess_loans(raw, "linear_svm", risky_label=1, out_dir=out)
    risky = spark.read.schema("loanID string").csv(f"{out}/risky")
    safe = spark.read.schema("loanID string").csv(f"{out}/notRisky")
    assert risky.count() + safe.count() == result.scored.count()
    assert risky.count() == result.scored.where(F.col("outcome") == 1).count()
    parts = [f for f in os.listdir(f"{out}/risky".removeprefix("file:")) if f.startswith("part-")]
    assert len(parts) == 1
    counts = {r.category: r.n for r in result.counts.collect()}
    assert counts == {"Risky": risky.count(), "Not risky": safe.count()}
    with pytest.raises(Exception):
        loan_jobs.assess_loans(raw, "linear_svm", risky_label=1, out_dir=out)
    assert spark.read.schema("loanID string").csv(f"{out}/risky").count() == risky.count()


def test_income_quantiles_within_rank_error(spark, small_tables):
    raw = loan_jobs.raw_loans(spark, small_tables)
    est = loan_jobs.approx_income_quantiles(spark, small_tables).collect()
    pdf = raw.select("loan_status", "applicant_income").toPandas()
    pdf = pdf[pdf["applicant_income"].notna()]
    for r in est:
        grp = pdf[pdf["loan_status"].isna()] if r.loan_status is None else pdf[pdf["loan_status"] == r.loan_status]
        values = np.sort(grp["applicant_income"].to_numpy())
        n = len(values)
        target = math.ceil(r.q * n)
        lo = np.searchsorted(values, r.value, side="left") + 1
        hi = np.searchsorted(values, r.value, side="right")
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.loan_status, r.q)


def test_roc_auc_is_exact(spark, small_tables):
    got = loan_jobs.logistic_roc_auc(spark, small_tables).first()
    fitted = loan_jobs.fit_on_training_split(spark, small_tables, "logistic")
    scored = classify.score(fitted.model, fitted.test).toPandas()
    pos = scored[scored["outcome"] == 1]["probability"].to_numpy()
    neg = scored[scored["outcome"] == 0]["probability"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)
    assert got.test_rows == len(scored)


def test_generic_indicators_and_parsing(spark):
    from pyspark.sql.types import DoubleType, IntegerType

    df = spark.createDataFrame([("Yes", "1", "2.5"), ("yes", "0", "0.1")], "m string, c string, x string")
    enc = ops.encode_indicators(df, {"m": "Yes"})
    assert [r.m for r in enc.collect()] == [1, 0]
    parsed = ops.parse_columns(df, {"c": IntegerType(), "x": DoubleType()})
    assert [(r.c, r.x) for r in parsed.collect()] == [(1, 2.5), (0, 0.1)]
    bad = spark.createDataFrame([("1.5",)], "c string")
    with pytest.raises(Exception):
        ops.parse_columns(bad, {"c": IntegerType()}).collect()


def test_unkeyed_split_is_disjoint_and_exhaustive(spark, small_tables):
    enc = loan_jobs.encoded_loans(spark, small_tables).withColumn("row", F.monotonically_increasing_id())
    enc = enc.cache()
    train, test = ops.split_train_test(enc, key=None, seed=3)
    assert train.count() + test.count() == enc.count()
    assert train.join(test, "row").count() == 0
    enc.unpersist()
