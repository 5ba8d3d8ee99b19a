"""Words of a text as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Between words: white space of ASCII.
GAPS = r"[\x20\x09-\x0D]+"
#: Between words of letters and digits: every other character of ASCII.
MARKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, between: str = GAPS) -> Column:
    """The words of ``text`` in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")
