"""Incremental versions of the basket, event and loan jobs on Structured Streaming.

Every job reads a folder that files keep arriving in, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: sources are
replayed from the last committed offsets, file sinks commit each micro-batch
exactly once, and merges into keyed tables keep per key the newest value seen,
so a replayed batch changes nothing.

Deduplication state is bounded by a watermark. The promises that make this
exact: copies of a row are identical (so they carry the same arrival time) and
rows arrive in arrival-time order, so a copy can never fall behind the
watermark of its original.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions.time import as_instant, as_wall_clock
from ledgerline.functions.tokens import clean_basket
from ledgerline.operators import changes as change_ops
from ledgerline.operators import events as event_ops
from ledgerline.plans.change_jobs import merge_loan_changes, score_latest_changes
from ledgerline.sources.keyed_table import KeyedTable


def arriving_files(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files that land in ``folder``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(folder))


def state_partitions(spark: SparkSession, count: int | None):
    """Start queries with ``count`` state partitions (fixed in the checkpoint from the first start).

    Streaming state is split by the shuffle partition count in force when a
    query first starts; size it to the cluster's cores rather than to batch
    shuffles. Such a query keeps only the newest version of its state in memory.
    Older ones, which only a batch that runs again needs, are read back from the
    checkpoint. The session settings are restored afterwards.
    """
    from contextlib import contextmanager

    @contextmanager
    def scope():
        partitions, versions = "spark.sql.shuffle.partitions", "spark.sql.streaming.maxBatchesToRetainInMemory"
        if count is None:
            yield
            return
        old = {key: spark.conf.get(key) for key in (partitions, versions)}
        spark.conf.set(partitions, str(count))
        spark.conf.set(versions, str(min(int(old[versions]), 1)))
        try:
            yield
        finally:
            for key, value in old.items():
                spark.conf.set(key, value)
    return scope()


def _run(writer, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_lines_to_baskets(lines: DataFrame, output: str, checkpoint: str, horizon: str = "1 day",
                            until_caught_up: bool = True) -> StreamingQuery:
    """Append one clean basket per distinct line id to the Parquet folder ``output``.

    A reloaded line (same ``line_id``, identical row) is written once: line ids
    are remembered for ``horizon`` of arrival time.
    """
    baskets = (lines.withColumn("_arrived", as_instant("received_at")).withWatermark("_arrived", horizon)
               .dropDuplicatesWithinWatermark(["line_id"])
               .select("line_id", "source_file", "line_no", clean_basket("value").alias("items")))
    return _run(baskets.writeStream.format("parquet").option("path", output).outputMode("append"),
                checkpoint, until_caught_up)


def stream_item_support_counts(lines: DataFrame, counts: KeyedTable, checkpoint: str, horizon: str = "1 day",
                               until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``counts`` (keyed by item) at the number of distinct line ids holding each item.

    Each micro-batch emits the new running totals of the items it touched;
    they replace the stored totals, so replaying a batch is harmless.
    """
    totals = (lines.withColumn("_arrived", as_instant("received_at")).withWatermark("_arrived", horizon)
              .dropDuplicatesWithinWatermark(["line_id"])
              .select(F.explode(clean_basket("value")).alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).alias("baskets")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts.upsert(batch.select("item", "baskets"), _replace_by_key(["item"]))

    return _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint, until_caught_up)


def _replace_by_key(keys: list[str]):
    def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is None:
            return incoming
        return current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
    return merge


def stream_dedupe_events(events: DataFrame, output: str, checkpoint: str, horizon: str = "1 hour",
                         columns: tuple[str, ...] = ("event_id", "basket_id", "store_id", "ts", "ingest_ts",
                                                     "item", "qty"),
                         until_caught_up: bool = True) -> StreamingQuery:
    """Append every distinct event once to the Parquet folder ``output``."""
    unique = (events.withColumn("_arrived", as_instant("ingest_ts")).withWatermark("_arrived", horizon)
              .dropDuplicatesWithinWatermark(["event_id"])
              .select(*columns))
    return _run(unique.writeStream.format("parquet").option("path", output).outputMode("append"),
                checkpoint, until_caught_up)


def stream_hourly_item_counts(events: DataFrame, output: str, late_output: str, checkpoint: str,
                              max_delay: str = "24 hours", until_caught_up: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly units and events per store and item, each window written once, when final.

    Events arriving more than ``max_delay`` after they happened are left out;
    their ids are written to ``late_output`` so the number dropped can be
    reported. The event-time watermark trails by the same ``max_delay``, so no
    event that is on time is ever behind it, and a window is final once the
    watermark passes its end.
    """
    delay_us = _micros(max_delay)
    on_time = events.where(F.col("item").isNotNull() & (F.col("qty") > 0)
                           & (event_ops.micros_between("ts", "ingest_ts") <= F.lit(delay_us)))
    windows = (on_time.withColumn("_at", as_instant("ts")).withWatermark("_at", max_delay)
               .dropDuplicatesWithinWatermark(["event_id"])
               .groupBy("store_id", F.window("_at", "1 hour").alias("w"), "item")
               .agg(F.sum("qty").cast("long").alias("units"), F.count(F.lit(1)).alias("events"))
               .select("store_id", as_wall_clock("w.start").alias("window_start"),
                       "item", "units", "events"))
    counted = _run(windows.writeStream.format("parquet").option("path", output).outputMode("append"),
                   f"{checkpoint}/windows", until_caught_up)
    late = (events.where(event_ops.micros_between("ts", "ingest_ts") > F.lit(delay_us))
            .select("event_id", "ingest_ts"))

    def keep_late(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(f"{late_output}/batch={batch_id}")

    dropped = _run(late.writeStream.foreachBatch(keep_late), f"{checkpoint}/late", until_caught_up)
    return counted, dropped


def stream_final_store_hours(events: DataFrame, output: str, checkpoint: str, max_delay: str = "24 hours",
                             until_caught_up: bool = True) -> StreamingQuery:
    """Append units and events per store and hour to ``output``, each hour once, when it is final.

    An event counts if it is a purchase that arrived 0 to ``max_delay`` after it happened. An hour
    is final once a counted event happened ``max_delay`` or more after its end: what
    happened in it can then only arrive too late. Hours that aren't final at the end of the input
    stay in the state, and a later run on the same checkpoint finishes them. The rows don't depend on
    how the input is cut into batches, as long as it comes in order of arrival.

    Copies of an event are dropped within its hour. The end of the hour, not the event's own time, decides
    when state is dropped, so an event that arrives at the last moment still counts.
    """
    counted = event_ops.bought(events).where(event_ops.micros_between("ts", "ingest_ts").between(0, _micros(max_delay)))
    hours = (counted.withColumn("_at", as_instant("ts")).withWatermark("_at", max_delay)
             .select("store_id", "event_id", "qty", F.window("_at", "1 hour").alias("hour"))
             .dropDuplicates(["event_id", "hour"]).groupBy("store_id", "hour")
             .agg(F.sum("qty").cast("long").alias("units"), F.count("*").alias("events"))
             .select("store_id", as_wall_clock("hour.start").alias("window_start"), "units", "events"))
    return _run(hours.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, until_caught_up)


def close_open_windows(spark: SparkSession, events: DataFrame, output: str, closed_output: str,
                       watermark: str | None, max_delay: str = "24 hours") -> None:
    """At the end of a bounded input, write the hourly windows the stream has not emitted.

    A window is emitted by the stream only once the watermark passes its end,
    so when the input is known to be complete the last ``max_delay`` of
    windows are still open. They are computed here in batch from the same
    input (``events``, read as a table), restricted to event times after the
    final ``watermark`` minus an hour when it is known, and any window the
    stream already wrote is left out, so no window is written twice. They go
    to ``closed_output``: the stream's own folder lists only the files its
    sink committed. Read both with :func:`hourly_counts`.
    """
    from ledgerline.operators.events import hourly_item_counts, on_time_purchases

    delay_us = _micros(max_delay)
    scans = on_time_purchases(events, delay_us)
    if watermark:
        cutoff = F.to_timestamp(F.lit(watermark)) - F.expr("INTERVAL 1 HOUR")
        scans = scans.where(as_instant("ts") >= cutoff)
    pending = hourly_item_counts(scans)
    emitted = spark.read.parquet(output).select("store_id", "window_start", "item")
    missing = pending.join(emitted, ["store_id", "window_start", "item"], "left_anti")
    missing.select("store_id", "window_start", "item", "units", "events").write.mode("append").parquet(closed_output)


def hourly_counts(spark: SparkSession, output: str, closed_output: str | None = None) -> DataFrame:
    """Windows written by the stream plus, if given, those closed at the end of input."""
    counts = spark.read.parquet(output)
    if closed_output is not None:
        counts = counts.unionByName(spark.read.schema(counts.schema).parquet(closed_output))
    return counts


def final_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark a finished query last reported, if any."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return None if mark in (None, "1970-01-01T00:00:00.000Z") else mark


def _micros(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale * 1_000_000


def stream_loan_changes(changes: DataFrame, table: KeyedTable, checkpoint: str,
                        until_caught_up: bool = True) -> StreamingQuery:
    """Merge each micro-batch of loan changes into the versioned loan table.

    A late change older than the version already applied to its loan loses,
    deletes stay as tombstones, and a replayed batch leaves the table as it
    was. Read the visible rows with :func:`ledgerline.operators.changes.live_rows`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_loan_changes(table, batch)

    return _run(changes.writeStream.foreachBatch(merge), checkpoint, until_caught_up)


def stream_loan_scores(changes: DataFrame, model: PipelineModel, scores: KeyedTable, checkpoint: str,
                       until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``scores`` (keyed by loan id) at the model's score of each loan's latest change.

    A loan whose latest change is a delete or incomplete keeps a tombstone
    instead of a score; older changes arriving late never replace newer ones.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = change_ops.latest_changes(change_ops.dedupe_changes(batch))
        scored = score_latest_changes(model, latest)
        rows = (latest.select("loan_id", change_ops.VERSION)
                .join(scored, "loan_id", "left")
                .withColumn(change_ops.DELETED, F.col("prediction").isNull()))
        scores.upsert(rows, newest_score)

    return _run(changes.writeStream.foreachBatch(merge), checkpoint, until_caught_up)


def newest_score(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per loan, the score row of the newest change version."""
    rows = incoming if current is None else current.unionByName(incoming)
    others = [c for c in rows.columns if c not in ("loan_id", change_ops.VERSION)]
    return (rows.groupBy("loan_id").agg(F.max(F.struct(change_ops.VERSION, *others)).alias("m"))
            .select("loan_id", "m.*").select(*rows.columns))


def live_scores(scores: KeyedTable) -> DataFrame:
    return scores.read().where(~F.col(change_ops.DELETED)).select("loan_id", "probability", "prediction")
