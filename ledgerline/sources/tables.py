"""Readers: Parquet tables in a folder, catalog tables bound by position, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Positional names of the loan table's thirteen columns. Five of them are never
# read by the encoding, but a NULL in any of them still drops the row.
LOAN_POSITION_NAMES = (
    "loan_id", "gender", "married", "unused_3", "education", "unused_5",
    "applicant_income", "unused_7", "loan_amount", "unused_9",
    "credit_history", "unused_11", "loan_status",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Expose Parquet tables of a folder as temporary views under their names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def read_catalog_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """All columns of a catalog table, in catalog order."""
    qualified = f"{database}.{table}" if database else table
    return spark.table(qualified)


def bind_by_position(df: DataFrame, names: tuple[str, ...] = LOAN_POSITION_NAMES) -> DataFrame:
    """Rename the leading columns by position, refusing tables that are too narrow.

    Values, NULLs, NaNs and types are untouched; columns past the named ones
    are dropped.
    """
    if len(df.columns) < len(names):
        raise ValueError(
            f"table has {len(df.columns)} columns, {len(names)} are needed to bind by position")
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns, names)])


def read_bank_risk_by_position(spark: SparkSession, table: str = "bank_risk",
                               database: str | None = "default") -> DataFrame:
    """Read the loan table from the catalog and bind its 13 columns by position."""
    return bind_by_position(read_catalog_table(spark, table, database))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line, blank lines included.

    Lines end only at ``\\n``, so a stray carriage return or tab stays part of
    the value, byte for byte.
    """
    return spark.read.option("lineSep", "\n").schema("value string").text(path)
