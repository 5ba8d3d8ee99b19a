"""Spelling variants: which rare words of a corpus are misspellings of frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Their letters, taken without order, then differ in two places at most: as
binary vectors over (letter, how often so far) they have a Hamming distance of two
or less. The places of the vectors are dealt over six parts. Two such vectors agree
in at least four whole parts, so each vector gets one signature for every choice of
four parts, and an equi-join on signatures finds every near pair. Vectors with a
common signature are then compared themselves, and the words of near vectors last.

Words with the same letters have one vector between them, so a family of anagrams
is joined once, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ascii_lower
from ledgerline.sources.storage import cut_lineage

#: A word: Latin letters with and without accents.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A form must be so many times as frequent as its variant.
FORM_RATIO = 5
FAR = 2
PARTS = 6
#: Common letters first, so that dealing them out in turn fills the parts evenly.
LETTERS = "etaoinshrdlucmfwygpbvkxqjz"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, with A to Z in lower case; NULL for NULL."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def count_words(words: DataFrame, word: str = "word", least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """How often each word occurs: ``word, n``. Short and rare words are left out, and NULL."""
    return (words.where(F.length(word) >= least_letters).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_times))


def letters_of(word: Column) -> Column:
    """The letters of a word without their order."""
    return F.array_join(F.array_sort(F.split(word, "")), "")


@lru_cache(maxsize=100_000)
def _place(letter: str, before: int) -> tuple[int, int, int]:
    """Of a place of the vectors: its part, a hash, and one of 64 bits."""
    rank = LETTERS.find(letter) if letter in LETTERS else ord(letter)
    mixed = (ord(letter) << 32 | before + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 31) * 0xBF58476D1CE4E5B9 % 2**64
    return (rank + before * (PARTS // 2)) % PARTS, mixed, 1 << (mixed >> 58)


def sign(letters: str) -> tuple[int, list[int]]:
    """The vector of ``letters`` in 64 bits, and its signatures as hashes, one for each choice of all but ``FAR`` parts.

    Places may share a bit or a hash. Vectors then look closer than they are, never farther.
    """
    parts, bits, before = [0] * PARTS, 0, dict.fromkeys(letters, 0)
    for letter in letters:
        part, mixed, bit = _place(letter, before[letter])
        parts[part] ^= mixed
        bits |= bit
        before[letter] += 1
    kept = combinations(range(PARTS), PARTS - FAR)
    return bits - (bits >> 63 << 64), [hash((number, *[parts[k] for k in choice])) for number, choice in enumerate(kept)]


def _sign_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = batch.column(0).to_pylist()
        bits, signatures = zip(*map(sign, letters)) if letters else ((), ())
        yield pa.RecordBatch.from_pydict({"letters": letters, "bits": pa.array(bits, pa.int64()), "signatures": pa.array(signatures, pa.list_(pa.int64()))})


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of the distinct ``word`` that are one edit apart, both ways round: ``word, near``."""
    spelt = cut_lineage(words.select("word", letters_of(F.col("word")).alias("letters")))
    signed = cut_lineage(spelt.select("letters").distinct().mapInArrow(_sign_all, "letters string, bits long, signatures array<long>"))
    signed = signed.select("letters", "bits", F.explode("signatures").alias("signature"))
    a, b = signed.toDF("a", "bits_a", "signature"), signed.toDF("b", "bits_b", "signature")
    differ = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    # Words with the same letters are never one edit apart.
    close = cut_lineage(a.join(b, "signature").where((F.col("a") < F.col("b")) & (differ <= FAR)).select("a", "b").distinct())
    found = (close.join(spelt.toDF("word", "a"), "a").join(spelt.toDF("near", "b"), "b")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(counts: DataFrame) -> DataFrame:
    """Each word with its form and root: ``word, form, root, n, n_near, form_n``.

    ``counts`` has distinct words with their number ``n``. The form of a word is the most
    frequent near word, of several the first in code-point order, if it is at least
    ``FORM_RATIO`` times as frequent; else NULL. The root follows forms to the last one, and is the
    word itself if it has none. ``n_near`` counts all near words. An empty table gives no rows.
    """
    counts = cut_lineage(counts.select("word", "n"))
    nearest = near_pairs(counts).join(counts.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    joined = counts.join(nearest, "word", "left")
    is_form = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    found = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                      F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n")))
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every step doubles how far words see, and forms grow ever more frequent, so it ends."""
    reach = forms.toDF("word", "root")
    while True:
        further = reach.toDF("root", "further")
        reach = cut_lineage(reach.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if reach.where("moved").isEmpty():
            return reach.drop("moved")
        reach = reach.drop("moved")
