"""Tables reopened elsewhere, baskets told apart by date, and what whole jobs leave beside their rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import events
from ledgerline.plans import basket_jobs, loan_jobs
from ledgerline.sources.keyed_table import KeyedTable
from ledgerline.sources.storage import new_run_dir, shared_dir
from ledgerline.sources.tables import read_table


def test_keyed_table_keeps_every_row_when_reopened_with_other_defaults(spark):
    path = f"{new_run_dir(spark, 'test-reopen')}/t"
    KeyedTable(spark, path, ["id"], buckets=4).create(spark.range(20).withColumn("v", F.lit("old")))
    newer = spark.range(10, 25).withColumn("v", F.lit("new"))
    merge = lambda current, incoming: current.join(incoming.select("id"), "id", "left_anti").unionByName(incoming)
    KeyedTable(spark, path, ["id"], buckets=6).upsert(newer, merge)
    got = {r.id: r.v for r in KeyedTable(spark, path, ["id"]).read().collect()}
    assert got == {i: "old" if i < 10 else "new" for i in range(25)}


def test_baskets_of_the_same_month_in_two_years_stay_apart(spark):
    rows = [(1, 7, dt.datetime(2026, 1, 2), "a", 1), (2, 7, dt.datetime(2027, 1, 2), "b", 1), (2, 7, dt.datetime(2027, 1, 2), "b", 1)]
    scans = spark.createDataFrame(rows, "event_id long, customer_id long, ts timestamp_ntz, item string, qty int")
    got = sorted((r.month, r.bucket, r["items"]) for r in events.customer_bucket_baskets(scans).collect())
    assert got == [(1, 0, ["a"]), (1, 0, ["b"])]


def test_basket_job_reports_lines_that_mining_would_refuse(spark):
    out = new_run_dir(spark, "test-flagged")
    lines = spark.createDataFrame([("a b",), ("",), ("a a",), ("a  b",), ("b",)], "value string")
    basket_jobs.mine_basket_lines(lines, 0.5, 0.5, out_dir=out)
    assert spark.read.json(f"{out}/flagged_lines").first()["flagged_lines"] == 3


def test_loan_job_writes_a_preview_in_id_order(spark, small_tables):
    out = new_run_dir(spark, "test-preview")
    result = loan_jobs.assess_loans(read_table(spark, small_tables, "bank_risk"), "random_forest", 1, out_dir=out)
    preview = [r["loanID"] for r in spark.read.parquet(f"{out}/preview").collect()]
    assert len(preview) == 20 and preview == sorted(preview)
    assert result.counts.agg(F.sum("n" if "n" in result.counts.columns else result.counts.columns[-1])).first()[0] == result.scored.count()


def test_outputs_follow_the_checkpoint_folder_of_the_context(spark):
    named = spark.conf.get("spark.checkpoint.dir", None)
    assert shared_dir(spark) == (named or spark.sparkContext.getCheckpointDir()).rstrip("/")


def test_confusion_and_comparison_cover_the_same_test_rows(spark, small_tables):
    confusion = loan_jobs.logistic_confusion_counts(spark, small_tables)
    rows = [tuple(r) for r in confusion.collect()]
    accuracy = loan_jobs.logistic_accuracy(spark, small_tables).first()["accuracy"]
    right = sum(r[-1] for r in rows if int(r[0]) == int(r[1]))
    assert abs(right / sum(r[-1] for r in rows) - accuracy) < 1e-9
    compared = loan_jobs.compare_model_accuracy(spark, small_tables).collect()
    assert len(compared) >= 4 and all(0.5 < r["accuracy"] <= 1 for r in compared)
