"""Does the loan model still fit what it is applied to?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.loans import indicator
from ledgerline.operators import changes, classify, distributions, loans
from ledgerline.plans.loan_jobs import raw_loans, train_test
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import read_table

#: The model's features under the names of the raw columns.
INDICATORS = ("gender", "married", "education")
NUMBERS = ("applicant_income", "loan_amount", "credit_history")


def feature_values(applications: DataFrame, *keep: str) -> DataFrame:
    """A row for each complete application and model feature: ``feature, value`` and the columns to ``keep``."""
    values = [(name, indicator(name, loans.POSITIVE[name])) for name in INDICATORS] + [(name, F.col(name)) for name in NUMBERS]
    return loans.drop_incomplete(applications).select(*keep, F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value")) for name, value in values])))


def loan_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's changed applications lie from the loan table, feature by feature."""
    updates = changes.dedupe_changes(read_table(spark, tables_dir, "loan_updates")).where("op != 'D'")
    month = F.to_date(F.date_trunc("month", "changed_at"))
    found = distributions.largest_distances(feature_values(read_table(spark, tables_dir, "bank_risk")),
                                            feature_values(updates.withColumn("month", month), "month"), "feature", "month", "value")
    return found.select("month", "feature", F.col("n").alias("applications"), F.col("distance").alias("drift"))


#: What applicants are compared by.
AUDITED = ("gender", "married", "education", "self_employed", "property_area")


def audit_loan_model_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group of unseen applicants: how many were approved, and how many the logistic model would approve."""
    complete = loans.drop_incomplete(raw_loans(spark, tables_dir))
    train, test = train_test(loans.encode(complete, keep_raw=True))
    scored = classify.score(classify.fit(train), test)
    groups = F.inline(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(f"raw.{name}").alias("value")) for name in AUDITED]))
    return scored.select("outcome", "probability", groups).groupBy("attribute", "value").agg(
        F.count("*").alias("loans"), F.avg("outcome").alias("approved_share"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("probability") > 0.5).cast("int")).alias("predicted_share"))


def retrain_loans_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the logistic model on the updated loan table, save it, and compare it with the current one on unseen loans."""
    old = raw_loans(spark, tables_dir)
    merged = cut_lineage(loans.encode_complete(changes.apply_changes(old, read_table(spark, tables_dir, "loan_updates"))))
    train, test = train_test(merged)
    retrained = classify.fit(train)
    retrained.write().save(f"{new_run_dir(spark, 'retrained-logistic')}/model")
    found = None
    for name, model in (("current", classify.fit(train_test(loans.encode_complete(old))[0])), ("retrained", retrained)):
        right = ((F.col("probability") > 0.5).cast("int") == F.col("outcome")).cast("int")
        measured = classify.score(model, test).agg(F.count("*").alias("test_rows"), F.avg(right).alias("accuracy"),
                                                   F.avg((F.col("probability") - F.col("outcome")) ** 2).alias("brier")).select(F.lit(name).alias("model"), "*")
        found = measured if found is None else found.unionByName(measured)
    return found
