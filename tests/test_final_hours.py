"""Final store hours from a stream: the same rows however the input is cut, and across restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ledgerline.streaming import jobs

SCHEMA = "event_id long, store_id int, ts timestamp_ntz, ingest_ts timestamp_ntz, item string, qty int"
DAY = timedelta(hours=24)


def arrivals() -> list[tuple]:
    """Scans made up for the test, in order of arrival: copies, returns, early and late ones, delays of exactly a day."""
    rng, start, rows = random.Random(8), datetime(2026, 3, 28, 22), []
    for event in range(300):
        ts = start + timedelta(minutes=rng.randrange(60 * 80))
        delay = rng.choice([timedelta(0), timedelta(seconds=5), DAY, DAY + timedelta(microseconds=1), timedelta(seconds=-1), timedelta(hours=rng.randrange(30))])
        row = (event, rng.randrange(3), ts, ts + delay, rng.choice(["tea", "milk", None]), rng.choice([1, 1, 2, 0, -1]))
        rows += [row] * rng.choice([1, 1, 2])
    return sorted(rows, key=lambda row: (row[3], row[0]))


@pytest.mark.parametrize("cuts", [[150], [20, 21, 60, 200, 290]])
def test_hours_come_once_and_final(spark, tmp_path, cuts):
    rows = arrivals()
    counted = {row for row in rows if row[4] and row[5] > 0 and timedelta(0) <= row[3] - row[2] <= DAY}
    last, want = max(row[2] for row in counted), {}
    for _, store, ts, _, _, qty in counted:
        hour = ts.replace(minute=0)
        if hour + timedelta(hours=25) <= last:
            units, events = want.get((store, hour), (0, 0))
            want[store, hour] = (units + qty, events + 1)
    inbox, schema = f"{tmp_path}/inbox", spark.createDataFrame([], SCHEMA).schema
    for number, (begin, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[begin:end], schema).coalesce(1).write.mode("append").parquet(inbox)
        if number % 2 or end == len(rows):  # a stop and a restart after every other file
            jobs.stream_final_store_hours(jobs.arriving_files(spark, inbox, schema), f"{tmp_path}/hours", f"{tmp_path}/checkpoint")
    got = spark.read.parquet(f"{tmp_path}/hours").collect()
    assert len(got) == len(want) and {(r.store_id, r.window_start): (r.units, r.events) for r in got} == want


def test_only_the_newest_version_of_the_state_stays_in_memory(spark, tmp_path):
    inbox, schema = f"{tmp_path}/inbox", spark.createDataFrame([], SCHEMA).schema
    for number in range(2):  # scans made up for the test; each file comes days after the one before
        ts = datetime(2026, 3, 1) + number * timedelta(days=9)
        rows = [(number * 4000 + event, 1, ts, ts, "tea", 1) for event in range(4000)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
    before = spark.conf.get("spark.sql.streaming.maxBatchesToRetainInMemory")
    with jobs.state_partitions(spark, 2):
        query = jobs.stream_dedupe_events(jobs.arriving_files(spark, inbox, schema), f"{tmp_path}/events", f"{tmp_path}/checkpoint",
                                          columns=("event_id", "ts"))
    states = [batch["stateOperators"][0] for batch in query.recentProgress if batch["numInputRows"]]
    first, second = [state["memoryUsedBytes"] / state["numRowsTotal"] for state in states]
    assert second < 1.2 * first
    assert spark.conf.get("spark.sql.streaming.maxBatchesToRetainInMemory") == before
    assert spark.read.parquet(f"{tmp_path}/events").count() == 8000
