"""Loan application preparation: completeness, encoding, splitting, profiling.

The loan table is bound by position (see :mod:`ledgerline.sources.tables`).
Incomplete rows are dropped *before* any projection, so a NULL in a column the
encoding never reads still removes the row. Everything is a projection, a
filter or one aggregation, so each step stays inside whole-stage code
generation and scales with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, StringType

from ledgerline.functions.loans import in_training_split, indicator, is_nan_safe, parse_as

# The six model features, in the order the classifiers see them, unscaled.
FEATURES = ("gender", "married", "education", "applicantIncome", "loanAmount", "creditHistory")
LABEL = "outcome"
KEY = "loanID"

# Exact values that mean 1 for each indicator; anything else, variants included, is 0.
POSITIVE = {"gender": "Male", "married": "Yes", "education": "Graduate", "outcome": "Y"}

# Values a clean row holds in each categorical column.
EXPECTED_VALUES = {
    "gender": ("Male", "Female"),
    "married": ("Yes", "No"),
    "education": ("Graduate", "Not Graduate"),
    "loan_status": ("Y", "N"),
}


def encode_indicators(df: DataFrame, positives: dict[str, str]) -> DataFrame:
    """Replace each named column by 1 where its text equals the given value exactly, else 0."""
    return df.withColumns({c: indicator(c, v) for c, v in positives.items()})


def parse_columns(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Convert columns through their text to the given types; bad text fails under ANSI mode."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: parse_as(c, fields[c], t) for c, t in types.items()})


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns, in order, by default)."""
    return df.orderBy(*(order_by or df.columns)).limit(n)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column.

    Empty strings and the text ``'NaN'`` are values, not gaps.
    """
    return df.na.drop("any", subset=subset)


def has_gap(df: DataFrame) -> F.Column:
    """Whether a row has a NULL in any column or a NaN in a floating one."""
    gap = F.lit(False)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        gap = gap | c.isNull() | (is_nan_safe(c) if _is_floating(f.dataType) else F.lit(False))
    return gap


def encode(df: DataFrame, swap_married_education: bool = False, keep_raw: bool = False) -> DataFrame:
    """The eight-column numeric table the classifiers train on.

    Columns are picked by position: 0 loan id, 1 gender, 2 married,
    4 education, 6 income, 8 amount, 10 credit history, 12 status. Indicators
    match exactly (case and spaces matter). ``swap_married_education``
    reproduces an encoding in which those two columns hold each other's
    values. The output of complete rows has no NULLs. ``keep_raw`` adds the row itself as the struct ``raw``.
    """
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def at(i: int):
        return F.col(f"`{cols[i]}`")

    married = indicator(at(2), POSITIVE["married"])
    education = indicator(at(4), POSITIVE["education"])
    if swap_married_education:
        married, education = education, married
    return df.select(
        at(0).cast("string").alias("loanID"),
        indicator(at(1), POSITIVE["gender"]).alias("gender"),
        married.alias("married"),
        education.alias("education"),
        parse_as(at(6), types[cols[6]], DoubleType()).alias("applicantIncome"),
        parse_as(at(8), types[cols[8]], DoubleType()).alias("loanAmount"),
        parse_as(at(10), types[cols[10]], IntegerType()).alias("creditHistory"),
        indicator(at(12), POSITIVE["outcome"]).alias("outcome"),
        *([F.struct(*[F.col(f"`{c}`") for c in cols]).alias("raw")] if keep_raw else []),
    )


def encode_complete(raw: DataFrame, swap_married_education: bool = False) -> DataFrame:
    """Drop incomplete rows, then encode."""
    return encode(drop_incomplete(raw), swap_married_education)


def with_split(encoded: DataFrame, key: str = KEY, seed: int = 42, train_fraction: float = 0.9) -> DataFrame:
    """Add ``split`` = ``'train'`` or ``'test'`` from a hash of the key."""
    return encoded.withColumn(
        "split", F.when(in_training_split(key, seed, train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_train_test(encoded: DataFrame, key: str | None = KEY, seed: int = 42,
                     train_fraction: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split; with a ``key``, rows sharing a key share a side.

    Without a key this falls back to ``randomSplit``, whose sides move with the
    partitioning of the input; the keyed form does not.
    """
    if key is None:
        train, test = encoded.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    inside = in_training_split(key, seed, train_fraction)
    return encoded.where(inside), encoded.where(~inside)


def ids_by_class(df: DataFrame, value: int, by: str = LABEL, id_col: str = KEY) -> DataFrame:
    """IDs of one class, duplicates included."""
    return df.where(F.col(by) == F.lit(value)).select(id_col)


def _is_floating(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def null_report(raw: DataFrame) -> DataFrame:
    """Per column: rows with NULL, rows with NaN and total rows; ``'*'`` for whole rows.

    One pass over the table computes every count; the single result row is
    then unpivoted on the executors.
    """
    fields = raw.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(is_nan_safe(c)) if _is_floating(f.dataType) else F.lit(0).cast("long")).alias(f"x{i}"))
    aggs.append(F.count_if(has_gap(raw)).alias("nall"))
    aggs.append(F.count(F.lit(1)).alias("rows"))
    row = raw.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                        F.col(f"x{i}").cast("long").alias("nans"))
               for i, f in enumerate(fields)]
    entries.append(F.struct(F.lit("*").alias("column_name"), F.col("nall").alias("nulls"),
                            F.lit(0).cast("long").alias("nans")))
    return (row.select(F.explode(F.array(*entries)).alias("e"), "rows")
            .select("e.column_name", "e.nulls", "e.nans", "rows"))


def row_hash(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values; NULL and NaN hash like any other value."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)


def distinct_rows_with_versions(raw: DataFrame, key: str = "loan_id") -> DataFrame:
    """Each distinct row once, with ``occurrences`` and ``versions``.

    Rows collapse when every column is equal (NULLs and NaNs equal
    themselves). ``versions`` is the number of distinct rows sharing the key.
    Both counts are aggregations with map-side partial counts, so a key
    repeated across a third of the table is still spread over all tasks.
    """
    cols = raw.columns
    distinct = raw.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("occurrences"))
    versions = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return distinct.join(versions, key, "left").select(*cols, "occurrences",
                                                       F.coalesce("versions", F.lit(0)).alias("versions"))


def loan_problems(raw: DataFrame, key: str = "loan_id") -> DataFrame:
    """Reasons each distinct loan row would be dropped or misread.

    One row per ``(loan_id, row_hash, reason)``: ``null_<column>``,
    ``nan_<column>``, ``variant_<column>`` for a categorical value outside the
    expected spellings, ``duplicate_row`` for a row present twice or more and
    ``conflicting_id`` for a loan id with several distinct rows.
    """
    rows = distinct_rows_with_versions(raw, key)
    hashed = rows.withColumn("row_hash", row_hash(raw.select(*raw.columns)))
    reasons = []
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        reasons.append(F.when(c.isNull(), F.lit(f"null_{f.name}")))
        if _is_floating(f.dataType):
            reasons.append(F.when(is_nan_safe(c), F.lit(f"nan_{f.name}")))
        if f.name in EXPECTED_VALUES and isinstance(f.dataType, StringType):
            allowed = EXPECTED_VALUES[f.name]
            reasons.append(F.when(c.isNotNull() & ~c.isin(*allowed), F.lit(f"variant_{f.name}")))
    reasons.append(F.when(F.col("occurrences") > 1, F.lit("duplicate_row")))
    reasons.append(F.when(F.col("versions") > 1, F.lit("conflicting_id")))
    return (hashed.select(F.col(key).alias("loan_id"), "row_hash",
                          F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("reasons"))
            .select("loan_id", "row_hash", F.explode("reasons").alias("reason")))
