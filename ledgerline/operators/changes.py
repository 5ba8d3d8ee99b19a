"""Loan change-feed operators: latest state, merges, version history, delays.

A change row carries ``change_id``, ``loan_id``, ``op`` (``I``, ``U`` or ``D``),
``changed_at``, ``ingested_at`` and the full new image of the loan row (all
NULL for a delete). Repeated deliveries share a ``change_id`` and are
identical. The order of changes to one loan is ``(changed_at, change_id)``;
arrival order never matters.

The latest change per loan is a ``max`` over a struct whose first fields are
the version, so it is an aggregation with map-side partial results: a loan
that holds a third of all changes is reduced on every partition before
anything is shuffled. Keeping the newest version is also associative and
idempotent, which is what lets the streaming merge apply batches in any order
and replay them safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.events import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, micros_between

LOAN_COLUMNS = (
    "loan_id", "gender", "married", "dependents", "education", "self_employed",
    "applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term",
    "credit_history", "property_area", "loan_status",
)
IMAGE_COLUMNS = LOAN_COLUMNS[1:]
VERSION = "_version"
DELETED = "_deleted"


def dedupe_changes(changes: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``change_id``, keeping ``columns`` (default: all).

    Repeated deliveries are identical rows, so a ``distinct`` over the needed
    columns removes them with a hash aggregation and a pruned scan.
    """
    cols = list(dict.fromkeys(["change_id", *(columns or changes.columns)]))
    return changes.select(*cols).distinct()


def version_of(changed_at: str = "changed_at", change_id: str = "change_id") -> F.Column:
    """A comparable version: later ``changed_at`` wins, then greater ``change_id``."""
    return F.struct(F.col(changed_at).alias("changed_at"), F.col(change_id).alias("change_id"))


def latest_changes(changes: DataFrame, carry: tuple[str, ...] = ("op",) + IMAGE_COLUMNS) -> DataFrame:
    """The last change of every loan: ``loan_id``, ``_version`` and the carried columns."""
    packed = F.struct(version_of().alias("v"), *[F.col(c) for c in carry])
    latest = changes.groupBy("loan_id").agg(F.max(packed).alias("last"))
    return latest.select("loan_id", F.col("last.v").alias(VERSION), *[F.col(f"last.{c}") for c in carry])


def versioned_state(latest: DataFrame) -> DataFrame:
    """Latest changes as table rows: the image, its version and a delete flag."""
    return latest.select(*LOAN_COLUMNS, VERSION, (F.col("op") == "D").alias(DELETED))


def keep_newest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge for versioned loan rows: per loan, the rows of the newest version.

    Rows without a version (the original table's rows) lose to any change but
    are kept, repeats included, while no change names their loan. Deletes stay
    as tombstones so an older change arriving later cannot bring a loan back.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    newest = (rows.where(F.col(VERSION).isNotNull())
              .groupBy("loan_id").agg(F.max(F.struct(VERSION, *[c for c in rows.columns
                                                                 if c not in ("loan_id", VERSION)])).alias("m"))
              .select("loan_id", "m.*"))
    untouched = rows.where(F.col(VERSION).isNull()).join(newest.select("loan_id"), "loan_id", "left_anti")
    return untouched.unionByName(newest.select(*rows.columns))


def live_rows(state: DataFrame) -> DataFrame:
    """Visible loan rows of a versioned state: tombstones and bookkeeping dropped."""
    return state.where(~F.coalesce(F.col(DELETED), F.lit(False))).select(*LOAN_COLUMNS)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The loan table after the whole change feed: latest change per loan wins.

    Loans without changes keep their rows unchanged (repeats included); a loan
    whose last change is a delete disappears; others become exactly one row,
    the last change's image.
    """
    latest = latest_changes(dedupe_changes(changes))
    unchanged = base.select(*LOAN_COLUMNS).join(latest.select("loan_id"), "loan_id", "left_anti")
    survivors = latest.where(F.col("op") != "D").select(*LOAN_COLUMNS)
    return unchanged.unionByName(survivors)


def base_state(base: DataFrame) -> DataFrame:
    """The original loan rows as unversioned, live state rows."""
    return base.select(*LOAN_COLUMNS, F.lit(None).cast("struct<changed_at:timestamp_ntz,change_id:bigint>")
                       .alias(VERSION), F.lit(False).alias(DELETED))


def late_changes(changes: DataFrame, min_delay_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Changes that arrived at least ``min_delay_micros`` after they happened."""
    delay = micros_between("changed_at", "ingested_at")
    return (dedupe_changes(changes, ("loan_id", "changed_at", "ingested_at"))
            .select("change_id", "loan_id", "changed_at", "ingested_at", delay.alias("_delay"))
            .where(F.col("_delay") >= F.lit(min_delay_micros))
            .select("change_id", "loan_id", "changed_at", "ingested_at",
                    floor_div(F.col("_delay"), MICROS_PER_HOUR).alias("delay_hours")))
