"""Reference SQL texts kept beside the jobs they describe.

Each ``sql/<name>.sql`` file states in plain DuckDB SQL what one job returns,
over the input tables registered as views under their own names. The test
suite runs them and compares their rows with the Spark jobs' rows.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (resources.files("ledgerline.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
