"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm import spelling_variants as spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary() -> dict[str, int]:
    """Words made up for the test: random ones, their misspellings, anagrams and repeated letters."""
    rng, words = random.Random(4), {}
    for _ in range(60):
        word = "".join(rng.choice("abeéñtü") for _ in range(rng.randrange(6, 12)))
        words[word] = rng.randrange(5, 5000)
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("abxÿ")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[::-1]])
            words[word] = rng.choice([5, 5, 25, rng.randrange(5, 600)])
    return words | {"a" * n: 5 ** (n - 5) for n in range(6, 12)}


def test_variants_match_all_pairs(spark):
    words = vocabulary()
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best is not None and words[best] >= 5 * words[word] else None
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words)
    for row in got:
        root = row.word
        while form[root]:
            root = form[root]
        want = (form[row.word], root, words[row.word], len(near[row.word]), words.get(form[row.word]))
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == want, row.word
    assert sum(value is not None for value in form.values()) > 50


def test_words_are_runs_of_letters(spark):
    texts = spark.createDataFrame([("Été l'AVION_x2 Łódź\n",), ("12 ",), (None,)], "text string")
    assert [row[0] for row in texts.select(spelling.words_of(F.col("text"))).collect()] == [["Été", "l", "avion", "x", "ód"], [], None]


def test_only_long_and_frequent_words_count(spark):
    rows = [("abcdef",)] * 5 + [("abcdeg",)] * 4 + [("abcde",)] * 9 + [(None,), ("",)]
    words = spark.createDataFrame(rows, "word string")
    assert [tuple(row) for row in spelling.count_words(words).collect()] == [("abcdef", 5)]
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0
