"""Column expressions for loan applications: indicators, parsing and keyed splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indicator(column: str | Column, positive: str) -> Column:
    """1 when the value's text equals ``positive`` exactly, else 0 (NULL included).

    The comparison is case-sensitive and untrimmed: ``'male'``, ``' Male'`` and
    ``'Yes '`` all give 0. Frequency-based indexers are deliberately avoided,
    since their codes change with the data.
    """
    return F.when(_col(column).cast("string") == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def parse_as(column: str | Column, source_type: DataType, target: DataType) -> Column:
    """Convert a value to ``target`` through its text, as a strict parser would.

    Values that already have the target type pass through unchanged. Others are
    rendered as text and parsed, so a float keeps its printed digits and an
    integer column never silently truncates ``1.5``; under ANSI mode bad text
    fails the job instead of turning into NULL.
    """
    c = _col(column)
    if source_type == target:
        return c
    return c.cast("string").cast(target)


def hash_bucket_prefix(key: str | Column, seed: int | str, digits: int = 8) -> Column:
    """First ``digits`` lower-case hex digits of ``md5('<seed>:' || key)``."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, digits)


def split_threshold(train_fraction: float, digits: int = 8) -> str:
    """The hex prefix below which a key falls into the training side.

    For 0.9 and eight digits this is ``e6666666``, i.e. ``floor(0.9 * 16**8)``.
    """
    return format(int(train_fraction * 16 ** digits), f"0{digits}x")


def in_training_split(key: str | Column, seed: int = 42, train_fraction: float = 0.9) -> Column:
    """True when a row's key places it in the training side of a keyed split.

    The side depends only on the key, so rows sharing a key share a side and the
    split does not move with partitioning, ordering or reruns.
    """
    return hash_bucket_prefix(key, seed) < F.lit(split_threshold(train_fraction))


def keyed_fold(key: str | Column, seed: int = 7, folds: int = 5) -> Column:
    """Fold number in ``[0, folds)``: the first hex digit of ``md5('<seed>:' || key)`` mod folds."""
    first_digit = F.conv(hash_bucket_prefix(key, seed, digits=1), 16, 10).cast("int")
    return F.pmod(first_digit, F.lit(folds))


def is_nan_safe(column: str | Column) -> Column:
    """True for a NaN double, False otherwise (NULL counts as not NaN)."""
    return F.coalesce(F.isnan(_col(column)), F.lit(False))
