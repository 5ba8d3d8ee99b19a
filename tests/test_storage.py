"""Tables in the shared folder."""

from __future__ import annotations

import os

import pytest

from ledgerline.sources import sinks
from ledgerline.sources.storage import cut_lineage, keep_result_only


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_the_tables_of_the_step_are_removed(spark):
    before, between = cut_lineage(spark.range(5)), []

    def step():
        between.append(_folder(cut_lineage(before.selectExpr("id + 1 AS id"))))
        return spark.read.parquet(between[0]).where("id > 2")

    result = keep_result_only(spark, step)
    assert sorted(r.id for r in result.collect()) == [3, 4, 5]
    assert not os.path.exists(between[0]) and before.count() == 5


def test_lines_per_group_keep_bytes_and_cost_no_process_per_file(spark, tmp_path, monkeypatch):
    """Both ways of writing give the same folders and lines; only Hadoop's leaves a checksum file beside each."""
    rows = spark.createDataFrame(
        [("a/b=1", 2, "tab\t "), ("a/b=1", 1, ""), ("é [x]", 1, "crème\r"), ("", 1, "none"), (None, 2, None)], "source string, line int, value string")

    def written(folder):
        sinks.write_lines_per_group(rows, str(folder), ["source"], ["line"])
        return {f.parent.name: f.read_bytes() for f in folder.glob("*/part-*")}

    plain = written(tmp_path / "plain")
    assert not list((tmp_path / "plain").rglob("*.crc"))
    assert plain == {"source=a%2Fb%3D1": b"\ntab\t \n", "source=é %5Bx%5D": "crème\r\n".encode(), "source=__HIVE_DEFAULT_PARTITION__": b"none\n\n"}
    back = spark.read.option("lineSep", "\n").text(str(tmp_path / "plain"))
    assert {(r.source, r.value) for r in back.collect()} == {("a/b=1", ""), ("a/b=1", "tab\t "), ("é [x]", "crème\r"), (None, "none"), (None, "")}
    monkeypatch.setattr(sinks, "_mounted", lambda df, path: None)
    rows = rows.where("source != ''")
    assert written(tmp_path / "hadoop").items() <= plain.items()
    with pytest.raises(Exception, match="(?i)already.exists"):
        written(tmp_path / "plain")
