"""Quality rules as a cascade that asks cheap, strict rules first.

Every rule is a SQL condition under which a text is rejected. A sample shows
how many texts each rule rejects and how long it takes; rules then run in the
order of rejections per second, and a text that one rule rejects is never
shown to the next. The order changes the work, not the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import GAPS, split_words

SYMBOLS = "#*$%&|<>"
#: Rows on which rules are tried to order them.
SAMPLE_ROWS = 2_000
WHITE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """Rejects a text where ``condition`` holds; NULL counts as not rejected."""

    name: str
    condition: Column


def base_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word and line counts that quality rules build on.

    * ``n_words``: words between white space
    * ``word_chars``: code points in words
    * ``n_symbols``: characters that mark-up and tables use
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in runs of three that the text holds twice or more

    Runs of three are compared by a 64-bit hash. NULL texts count as empty.
    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    counted = (df.withColumn("_words", split_words(F.col(text), GAPS))
               .withColumn("_lines", lines)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.translate(body, WHITE, "")).cast("long"))
               .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
               .drop("_words", "_lines"))
    return _repeated_words(counted).drop("_hashes")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the word hashes in ``_hashes``.

    Sorting the runs with their places brings equal ones together. Only texts
    with a repeated run go on to mark the places they cover.
    """
    runs = F.transform("_hashes", lambda word, i: F.xxhash64(word, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    repeated = F.size("_runs") > F.size(F.array_distinct("_runs"))
    sorted_runs = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    equal = F.filter("_sorted", lambda run, i: run["run"].eqNullSafe(F.get("_sorted", i - 1)["run"]) | run["run"].eqNullSafe(F.get("_sorted", i + 1)["run"]))
    # A run covers three words, less those that the run before it has covered.
    covered = F.aggregate(
        F.array_sort(F.transform(equal, lambda run: run["at"])), F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"])
    return (df.withColumn("_runs", F.slice(runs, F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))))
            .withColumn("_sorted", F.when(repeated, sorted_runs))
            .withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), 0).otherwise(covered).cast("long"))
            .drop("_runs", "_sorted"))


def text_rules(text: str = "text") -> list[Rule]:
    """Rules for prose in any language with spaces, to be used beside :func:`base_measures`."""
    body, letters = F.col(text), F.regexp_replace(F.col(text), r"\P{L}+", "")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("n_words")),
        Rule("word length", ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
        Rule("repeated lines", F.col("n_dup_lines") > 0.5 * F.size(F.split(body, "\n"))),
        Rule("capitals", F.length(F.regexp_replace(letters, r"\P{Lu}+", "")) > 0.5 * F.length(letters)),
        Rule("few letters", F.length(letters) < 0.5 * F.col("word_chars")),
        Rule("one word", F.size(F.array_distinct(split_words(body))) < 0.02 * F.col("n_words")),
    ]


def order_rules(df: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by texts rejected per second on a sample of at most ``sample_rows`` rows, best first."""
    sample = df.limit(sample_rows).cache()
    sample.count()
    worth = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.condition)).first()[0]
        worth.append(rejected / (time.perf_counter() - began))
    sample.unpersist()
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])]


def cascade(rules: Sequence[Rule]) -> Column:
    """Whether all ``rules``, asked in this order, accept the text."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.condition, False).otherwise(verdict)
    return verdict
