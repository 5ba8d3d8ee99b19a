"""Hand-worked cases for line splitting, baskets and printed formats."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import bracketed, itemset_line, ratio_two_decimals, rule_line_arrow, rule_line_tab
from ledgerline.functions.tokens import clean_basket, split_tokens

SPLITS = [
    ("a b", ["a", "b"]),
    ("a b  ", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b\t", ["a", "b\t"]),
    ("a a", ["a", "a"]),
    ("Café café café", ["Café", "café", "café"]),
]


def test_single_space_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in SPLITS], "value string")
    got = [r["t"] for r in df.select(split_tokens("value").alias("t")).collect()]
    assert got == [want for _, want in SPLITS]


def test_clean_basket_is_sorted_distinct_nonempty(spark):
    rows = [("b a  a c ",), ("",), ("   ",), ("z\t y",), ("é e f",)]
    df = spark.createDataFrame(rows, "value string")
    got = [r["b"] for r in df.select(clean_basket("value").alias("b")).collect()]
    assert got == [["a", "b", "c"], [], [], ["y", "z\t"], ["e", "f", "é"]]


def test_ratio_rounds_half_up_on_the_exact_ratio(spark):
    pairs = [(a, b) for b in range(1, 121) for a in range(0, b + 1)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {(r.a, r.b): r.s for r in df.select("a", "b", ratio_two_decimals("a", "b").alias("s")).collect()}
    for (a, b), s in got.items():
        cents = (Fraction(a, b) * 100 + Fraction(1, 2)).__floor__()
        assert s == f"{cents // 100}.{cents % 100:02d}", (a, b, s)


def test_printed_lines(spark):
    df = spark.createDataFrame([(["bread", "milk"], ["jam"], 5, 8)], "a array<string>, c array<string>, fs long, fa long")
    row = df.select(bracketed("a").alias("b"), itemset_line("a", "fs").alias("i"),
                    rule_line_tab("a", "c", "fs", "fa").alias("t"),
                    rule_line_arrow("a", "c", "fs", "fa").alias("r")).first()
    assert row.b == "[bread, milk]"
    assert row.i == "[bread, milk]\t5"
    assert row.t == "[bread, milk]\t[jam]\t0.63"
    assert row.r == "[bread, milk] => [jam] \t 0.63 "


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_wall_clock_round_trip_ignores_session_zone(spark, tz):
    from ledgerline.functions.time import as_instant, as_wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00.123456' AS t")
        row = df.select(as_wall_clock(as_instant("t")).alias("back"),
                        F.window(as_instant("t"), "1 hour").start.alias("w")).select(
            "back", as_wall_clock("w").alias("hour")).first()
        assert str(row.back) == "2026-03-08 02:30:00.123456"
        assert str(row.hour) == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
