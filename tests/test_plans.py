"""Physical plans of the preparation steps: no RDD round trips, no Python, pruned scans."""

from __future__ import annotations

import pytest

from ledgerline.plans import basket_jobs, change_jobs, event_jobs, loan_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    basket_jobs.clean_basket_lines, basket_jobs.basket_item_support, loan_jobs.encode_loans,
    loan_jobs.split_loans_keyed, loan_jobs.loan_null_report, event_jobs.late_purchase_events,
    event_jobs.customer_bucket_baskets, change_jobs.latest_loan_changes,
])
def test_preparation_stays_in_the_jvm(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert "ExistingRDD" not in plan
    for node in PYTHON_NODES:
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(basket_jobs.basket_item_support(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
    late = _plan(event_jobs.late_purchase_events(spark, small_tables))
    assert "unit_price" not in late and "customer_id" not in late
