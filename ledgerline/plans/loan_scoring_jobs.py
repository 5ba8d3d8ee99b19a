"""Loan scores to act on: approval probabilities that hold, and a scorecard for clerks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.loans import in_training_split
from ledgerline.operators import classify, distributions, loans, scorecard
from ledgerline.plans.loan_jobs import encoded_loans, raw_loans, train_test
from ledgerline.sources.storage import cut_lineage

TRAIN, CALIBRATE = 0.8, 0.9
#: Score of each model: the forest's share of approving trees, and how far the linear classifier's boundary is.
SCORES = {"random_forest": "probability", "linear_svm": "margin"}
FEATURES = {"gender": "gender", "married": "married", "education": "education", "applicantIncome": "applicant_income",
            "loanAmount": "loan_amount", "creditHistory": "credit_history"}


def calibrate_loan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of both models turned into probabilities, fitted on loans that the models have not seen.

    Loans are split by a hash of their ids: four fifths train the models, a tenth calibrates them, and the
    last tenth shows how good the probabilities are.
    """
    part = F.when(in_training_split("loanID", train_fraction=TRAIN), "train").when(in_training_split("loanID", train_fraction=CALIBRATE), "calibrate").otherwise("test")
    rows = cut_lineage(encoded_loans(spark, tables_dir).withColumn("part", part))
    found = None
    for model, score in SCORES.items():
        fitted = classify.fit(rows.where("part = 'train'"), model)
        scored = cut_lineage(classify.score(fitted, rows.where("part != 'train'")).select(
            F.lit(model).alias("model"), F.col("loanID").alias("loan_id"), "part", "outcome", F.col(score).alias("score")))
        calibrated = scorecard.fit_calibration(scored.where("part = 'calibrate'")).transform(scored)
        found = calibrated if found is None else found.unionByName(calibrated)
    return found


def build_loan_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per range of each feature, from the loans that train the logistic model."""
    return scorecard.build_scorecard(train_test(encoded_loans(spark, tables_dir))[0], FEATURES)


def score_incomplete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval probabilities of applications with gaps; missing features take the median of the training loans."""
    train = cut_lineage(train_test(encoded_loans(spark, tables_dir))[0])
    long = train.select(F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in FEATURES])))
    middle = {row["feature"]: row["median"] for row in distributions.medians(long, "feature", "value").collect()}
    raw = raw_loans(spark, tables_dir)
    missing = {name: F.col(f"raw.{column}").isNull() | F.isnan(F.col(f"raw.{column}").cast("double")) if name in ("applicantIncome", "loanAmount", "creditHistory")
               else F.col(f"raw.{column}").isNull() for name, column in FEATURES.items()}
    rows = loans.encode(raw.where(loans.has_gap(raw)), keep_raw=True)
    filled = F.array_compact(F.array(*[F.when(gap, FEATURES[name]) for name, gap in missing.items()]))
    whole = rows.select("loanID", filled.alias("filled"), *[F.when(gap, middle[name]).otherwise(F.col(name).cast("double")).alias(name) for name, gap in missing.items()])
    return classify.score(classify.fit(train), whole).select(F.col("loanID").alias("loan_id"), "filled", "probability")
