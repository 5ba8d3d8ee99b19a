"""Event, change-feed, sketch and storage operators against brute force and laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes as change_ops
from ledgerline.operators import sketches
from ledgerline.operators.sequence import with_successor
from ledgerline.plans import basket_jobs, event_jobs
from ledgerline.sources.keyed_table import KeyedTable
from ledgerline.sources.sinks import write_ids, write_lines
from ledgerline.sources.storage import new_run_dir
from ledgerline.sources.tables import read_lines


def test_successor_with_a_hot_key(spark):
    # one key holds most rows, so the range partitioning must cut it across partitions
    rows = [("hot", i, i * 10) for i in range(400)] + [(f"k{i}", j, j) for i in range(30) for j in range(3)]
    df = spark.createDataFrame(rows, "key string, pos int, v int")
    got = with_successor(df, "key", ["pos"], ["v"], partitions=8).toPandas()
    want = pd.DataFrame(rows, columns=["key", "pos", "v"]).sort_values(["key", "pos"])
    want["next_v"] = want.groupby("key")["v"].shift(-1)
    merged = got.merge(want, on=["key", "pos", "v"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    a = merged["next_v"].astype("float")
    b = merged["next_v_want"].astype("float")
    assert ((a == b) | (a.isna() & b.isna())).all()


def test_history_periods_with_ties(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "L1", "I", t), (2, "L1", "U", t + dt.timedelta(hours=1)), (3, "L1", "U", t + dt.timedelta(hours=1)),
            (3, "L1", "U", t + dt.timedelta(hours=1)), (4, "L2", "D", t)]
    df = spark.createDataFrame(rows, "change_id long, loan_id string, op string, changed_at timestamp_ntz")
    deduped = change_ops.dedupe_changes(df)
    linked = {r.change_id: r.next_changed_at
              for r in with_successor(deduped, "loan_id", ["changed_at", "change_id"], ["changed_at"]).collect()}
    assert linked == {1: t + dt.timedelta(hours=1), 2: t + dt.timedelta(hours=1), 3: None, 4: None}


def test_apply_changes_latest_wins_regardless_of_arrival(spark):
    t = dt.datetime(2026, 1, 1)
    cols = list(change_ops.LOAN_COLUMNS)
    base = spark.createDataFrame([("L1",) + (None,) * 12, ("L1",) + (None,) * 12, ("L2",) + (None,) * 12,
                                  ("L3",) + (None,) * 12],
                                 "loan_id string, gender string, married string, dependents string, education string, "
                                 "self_employed string, applicant_income double, coapplicant_income double, "
                                 "loan_amount double, loan_amount_term double, credit_history int, "
                                 "property_area string, loan_status string")
    feed = spark.createDataFrame(
        [(10, "L2", "U", t + dt.timedelta(days=2), "Female"),
         (9, "L2", "U", t + dt.timedelta(days=1), "Male"),      # older, arrives later
         (11, "L3", "D", t, None),
         (12, "L4", "I", t, "Male")],
        "change_id long, loan_id string, op string, changed_at timestamp_ntz, gender string")
    for c in cols[2:]:
        feed = feed.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    got = sorted((r.loan_id, r.gender) for r in change_ops.apply_changes(base, feed).collect())
    assert got == [("L1", None), ("L1", None), ("L2", "Female"), ("L4", "Male")]

    table = KeyedTable(spark, f"{new_run_dir(spark, 'test-merge')}/loans", ["loan_id"], buckets=4)
    table.create(change_ops.base_state(base))
    for part in (feed.where("change_id in (10, 11)"), feed.where("change_id in (9, 12)"), feed):
        table.upsert(change_ops.versioned_state(change_ops.latest_changes(part)), change_ops.keep_newest)
    assert sorted((r.loan_id, r.gender) for r in change_ops.live_rows(table.read()).collect()) == got


def test_distinct_counts_exact_when_small_and_close_when_large(spark):
    rows = [("small", i % 40) for i in range(400)] + [("large", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "item string, customer long")
    got = {r.item: r.estimate for r in sketches.distinct_counts(df, "item", "customer").collect()}
    assert got["small"] == 40
    assert abs(got["large"] - 5000) <= 0.05 * 5000


def test_top_items_ties_by_item(spark):
    rows = [(1, "b", 5), (1, "a", 5), (1, "c", 9), (2, "x", 1)]
    df = spark.createDataFrame(rows, "store_id int, item string, units long")
    got = [(r.store_id, r.rank, r.item) for r in sketches.top_per_group(df, "store_id", "item", "units", 2)
           .orderBy("store_id", "rank").collect()]
    assert got == [(1, 1, "c"), (1, 2, "a"), (2, 1, "x")]


def test_sampled_itemsets_meet_their_bounds(spark, small_tables):
    got = {tuple(r["items"]): r.est_support for r in event_jobs.sampled_frequent_itemsets(spark, small_tables).collect()}
    baskets = basket_jobs.line_baskets(spark, small_tables)
    n = baskets.count()
    from ledgerline.operators.mining import frequent_itemsets

    truth = {tuple(r["items"]): r.freq / n for r in frequent_itemsets(baskets, 0.04).collect()}
    for items, support in truth.items():
        if support >= 0.06:
            assert items in got
    for items, est in got.items():
        assert truth.get(items, 0.0) >= 0.04
        assert abs(est - truth[items]) <= 0.01


def test_id_export_is_one_file_and_modes_hold(spark):
    folder = f"{new_run_dir(spark, 'test-ids')}/ids"
    ids = spark.createDataFrame([("a",), ("b",), ("a",)], "loanID string").repartition(3)
    write_ids(ids, folder, mode="overwrite")
    write_ids(ids, folder, mode="overwrite")
    local = folder.removeprefix("file:")
    assert len([f for f in os.listdir(local) if f.startswith("part-")]) == 1
    assert sorted(r.loanID for r in spark.read.schema("loanID string").csv(folder).collect()) == ["a", "a", "b"]
    with pytest.raises(Exception):
        write_ids(ids, folder, mode="errorifexists")
    empty_folder = f"{new_run_dir(spark, 'test-ids-empty')}/ids"
    write_ids(ids.where("false"), empty_folder)
    assert len([f for f in os.listdir(empty_folder.removeprefix("file:")) if f.startswith("part-")]) == 1


def test_text_lines_round_trip(spark):
    # made-up lines with awkward white space, an empty line and non-ASCII text
    values = ["a b", "", "   ", "x\t", " lead", "Café café", "tail  "]
    folder = f"{new_run_dir(spark, 'test-lines')}/lines"
    write_lines(spark.createDataFrame([(v,) for v in values], "line string"), folder)
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == sorted(values)


def test_daily_counts_rerun_replaces(spark):
    t = dt.datetime(2026, 1, 2, 9)
    rows = [(1, "a b", t), (1, "a b", t), (2, "b", t), (3, "a", t + dt.timedelta(days=1))]
    lines = spark.createDataFrame(rows, "line_id long, value string, received_at timestamp_ntz")
    path = f"{new_run_dir(spark, 'test-daily')}/counts"
    event_jobs.write_daily_counts(event_jobs.daily_item_counts(lines), path)
    event_jobs.write_daily_counts(event_jobs.daily_item_counts(lines.where("line_id = 3")), path)
    got = sorted((str(r.day), r.item, r.baskets) for r in spark.read.parquet(path).collect())
    assert got == [("2026-01-02", "a", 1), ("2026-01-02", "b", 2), ("2026-01-03", "a", 1)]


def test_late_events_use_whole_seconds(spark):
    t = dt.datetime(2026, 3, 8, 1, 30)
    rows = [(1, 1, t, t + dt.timedelta(hours=24, microseconds=1)), (2, 1, t, t + dt.timedelta(hours=24)),
            (3, 1, t, t + dt.timedelta(days=2, seconds=1, microseconds=999_999))]
    df = spark.createDataFrame(rows, "event_id long, store_id int, ts timestamp_ntz, ingest_ts timestamp_ntz")
    from ledgerline.operators.events import late_events

    got = {r.event_id: r.delay_seconds for r in late_events(df).collect()}
    assert got == {1: 86400, 3: 2 * 86400 + 1}
    assert not math.isnan(got[1])


def test_replayed_and_reordered_batches_leave_the_table_unchanged(spark):
    t = dt.datetime(2026, 1, 1)
    schema = ("change_id long, loan_id string, op string, changed_at timestamp_ntz, gender string, married string, "
              "dependents string, education string, self_employed string, applicant_income double, "
              "coapplicant_income double, loan_amount double, loan_amount_term double, credit_history int, "
              "property_area string, loan_status string")
    filler = ("Yes", "0", "Graduate", "No", 1.0, 0.0, 1.0, 360.0, 1, "Urban", "Y")
    feed = spark.createDataFrame([
        (1, "A", "I", t, "Male") + filler,
        (2, "A", "U", t + dt.timedelta(hours=1), "Female") + filler,
        (3, "B", "I", t, "Male") + filler,
        (4, "B", "D", t + dt.timedelta(hours=2), None) + (None,) * 11,
    ], schema)

    def state_after(batches):
        table = KeyedTable(spark, f"{new_run_dir(spark, 'test-replay')}/loans", ["loan_id"], buckets=3)
        for ids in batches:
            part = feed.where(F.col("change_id").isin(ids))
            table.upsert(change_ops.versioned_state(change_ops.latest_changes(part)), change_ops.keep_newest)
        return sorted((r.loan_id, r.gender) for r in change_ops.live_rows(table.read()).collect())

    once = state_after([[1, 2, 3, 4]])
    assert once == [("A", "Female")]
    assert state_after([[1, 2, 3, 4], [1, 2, 3, 4]]) == once
    assert state_after([[4], [2], [1, 3], [2, 4]]) == once
