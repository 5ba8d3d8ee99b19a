"""Jobs over the ``loan_updates`` change feed and the ``bank_risk`` table it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes as ops
from ledgerline.operators import classify
from ledgerline.operators import loans as loan_ops
from ledgerline.operators.sequence import with_successor
from ledgerline.plans import loan_jobs
from ledgerline.sources.keyed_table import KeyedTable
from ledgerline.sources.storage import new_run_dir
from ledgerline.sources.tables import read_table

def loan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_updates")


def latest_loan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last change of every loan in the feed: its id, operation and time."""
    latest = ops.latest_changes(ops.dedupe_changes(loan_changes(spark, tables_dir), ("loan_id", "op", "changed_at")),
                                carry=("op",))
    return latest.select("loan_id", F.col(f"{ops.VERSION}.change_id").alias("change_id"), "op",
                         F.col(f"{ops.VERSION}.changed_at").alias("changed_at"))


def late_loan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived a day or more after they happened, with whole hours of delay."""
    return ops.late_changes(loan_changes(spark, tables_dir))


def merge_loan_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge a batch of changes into a versioned loan table; replays change nothing."""
    latest = ops.versioned_state(ops.latest_changes(ops.dedupe_changes(changes)))
    table.upsert(latest, ops.keep_newest)


def upsert_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan table after merging the whole change feed into it, in place.

    The table is created from ``bank_risk``. Merging the same feed again would
    change nothing.
    """
    table = KeyedTable(spark, f"{new_run_dir(spark, 'loan-table')}/loans", ["loan_id"])
    table.create(ops.base_state(read_table(spark, tables_dir, "bank_risk")))
    merge_loan_changes(table, loan_changes(spark, tables_dir))
    return ops.live_rows(table.read())


def loan_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of every loan with the period during which it was current.

    The history is written to a table keyed by ``change_id`` (rows with the
    same id are replaced, so a rerun leaves it unchanged) and read back.
    """
    changes = ops.dedupe_changes(loan_changes(spark, tables_dir), ("loan_id", "op", "changed_at"))
    linked = with_successor(changes, "loan_id", ["changed_at", "change_id"], ["changed_at"])
    history = linked.select("loan_id", "change_id", "op",
                            F.col("changed_at").alias("valid_from"),
                            F.col("next_changed_at").alias("valid_to"),
                            F.col("next_changed_at").isNull().alias("is_current"))
    table = KeyedTable(spark, f"{new_run_dir(spark, 'loan-history')}/history", ["change_id"])
    table.upsert(history, _replace_by("change_id"))
    return table.read().select("loan_id", "change_id", "op", "valid_from", "valid_to", "is_current")


def _replace_by(key: str):
    def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is None:
            return incoming
        return current.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    return merge


def score_latest_changes(model, latest: DataFrame) -> DataFrame:
    """Score the last change of each loan that is not a delete and is complete.

    A change image is encoded like a loan row: any NULL or NaN drops it.
    """
    live = latest.where(F.col("op") != "D").select(*ops.LOAN_COLUMNS)
    encoded = loan_ops.encode_complete(live)
    return classify.score(model, encoded).select(F.col("loanID").alias("loan_id"), "probability", "prediction")


def score_changed_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the loans in the change feed by their latest change (batch form)."""
    fitted = loan_jobs.fit_on_training_split(spark, tables_dir, "logistic")
    latest = ops.latest_changes(ops.dedupe_changes(loan_changes(spark, tables_dir)))
    return score_latest_changes(fitted.model, latest)
