"""Find passages of benchmark items in documents by winnowing.

Texts are sequences of words. Of every window of word n-grams, the one with the
least hash is a fingerprint. Two texts that share ``SPAN`` words share all n-grams
of a window, and so its fingerprint: no shared span of that length is missed,
though only about a quarter of the n-grams are compared. Each match is then
extended over the words around it, which settles what is really shared.

Words are compared by 64-bit hashes. All steps are SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import MARKS, ascii_lower, split_words
from ledgerline.sources.storage import cut_lineage

#: Words that a shared passage needs.
SPAN = 13
#: Words of an n-gram, and n-grams of a window. Together they span SPAN words.
GRAM = 7
WINDOW = SPAN - GRAM + 1
#: Benchmark fingerprints, of some 250 bytes each, up to which every task gets them all.
SENT_TO_ALL = 100_000


def _hashes(text: Column) -> Column:
    return F.transform(split_words(ascii_lower(text), MARKS), lambda word: F.xxhash64(word))


def _fingerprints(df: DataFrame, *keep: str) -> DataFrame:
    """One row for each fingerprint of ``words``: columns ``keep``, ``hash``, ``at`` and ``around``.

    ``around`` holds the n-gram with the ``SPAN - GRAM`` words on either side, NULL past the ends.
    """
    side = SPAN - GRAM
    ahead = lambda name, i, n: [F.get(name, i + j) for j in range(n)]
    grams = F.transform("words", lambda _, i: F.xxhash64(*ahead("words", i, GRAM)))
    lowest = F.transform("_grams", lambda _, i: F.least(*ahead("_grams", i, WINDOW)))
    # An n-gram is the least of some window if it equals the greatest of the minima of the windows over it.
    chosen = F.filter(F.transform("_grams", lambda gram, i: F.when(
        gram == F.greatest(*ahead("_lowest", i - WINDOW + 1, WINDOW)), F.struct(
            gram.alias("hash"), i.alias("at"),
            F.transform(F.sequence(i - side, i + GRAM + side - 1), lambda j: F.get("words", j)).alias("around")))),
        lambda found: found.isNotNull())
    return (df.withColumn("_grams", F.slice(grams, F.lit(1), F.greatest(F.size("words") - GRAM + 1, F.lit(0))))
            .withColumn("_lowest", lowest)
            .select(*keep, F.explode(chosen).alias("found")).select(*keep, "found.*"))


def _whole(df: DataFrame, length: int, *keep: str) -> DataFrame:
    """One row for each run of ``length`` words: columns ``keep``, ``hash`` and ``at``."""
    runs = F.transform("words", lambda _, i: F.struct(
        F.xxhash64(*[F.get("words", i + j) for j in range(length)]).alias("hash"), i.alias("at")))
    return (df.select(*keep, F.explode(F.slice(runs, F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(0)))).alias("found"))
            .select(*keep, "found.*"))


def _shared(a: str, b: str) -> tuple[Column, Column]:
    """How many words before and after the n-gram are equal, going outwards."""
    side = SPAN - GRAM

    def equal(places: range) -> Column:
        same = [F.coalesce(F.get(a, F.lit(j)) == F.get(b, F.lit(j)), F.lit(False)) for j in places]
        return reduce(lambda further, here: F.when(here, further + 1).otherwise(0), reversed(same), F.lit(0))

    return equal(range(side - 1, -1, -1)), equal(range(side + GRAM, 2 * side + GRAM))


def _join(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Join on ``hash``; ``items`` goes to every task only if it is known to be small."""
    items = cut_lineage(items)
    return texts.join(F.broadcast(items) if items.count() <= SENT_TO_ALL else items, "hash")


def find_passages(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents hold passages of benchmark items: ``key``, ``start``, ``end`` and ``items``.

    A passage is ``SPAN`` consecutive words of an item, or all words of a shorter
    one. ``start`` and ``end`` count document words from 0, ``end`` excluded;
    passages may overlap. NULL and empty texts hold none. Rows of ``documents``
    with one key are taken together.
    """
    docs = documents.select(F.col(key).alias("_key"), _hashes(F.col(text)).alias("words"))
    wanted = (items.select(F.col(item).cast("string").alias("item"), _hashes(F.col(item_text)).alias("words"))
              .where(F.size("words") > 0))
    long_items = _fingerprints(wanted.where(F.size("words") >= SPAN), "item")
    long_items = long_items.groupBy("hash", F.col("around").alias("there")).agg(F.collect_set("item").alias("items"))
    before, after = _shared("around", "there")
    found = (_join(_fingerprints(docs, "_key"), long_items)
             .select("_key", (F.col("at") - before).alias("start"), (F.col("at") + GRAM + after).alias("end"), "items")
             .where(F.col("end") - F.col("start") >= SPAN))
    short_items = wanted.where(F.size("words") < SPAN)
    lengths = [row[0] for row in short_items.select(F.size("words")).distinct().collect()]  # at most SPAN - 1
    for length in sorted(lengths):
        same = _whole(short_items.where(F.size("words") == length), length, "item").groupBy("hash").agg(F.collect_set("item").alias("items"))
        found = found.unionByName(_join(_whole(docs, length, "_key"), same)
                                  .select("_key", F.col("at").alias("start"), (F.col("at") + length).alias("end"), "items"))
    return found.withColumnRenamed("_key", key)


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts words inside any passage of :func:`find_passages`, ``items``
    lists the items found, sorted as strings. A document is contaminated if at
    least ``percent`` of its words are hit. Columns of these names are replaced.
    """
    covered = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("words"),
            F.greatest(span["end"], seen["end"]).alias("end")),
        lambda seen: seen["words"])
    hits = (find_passages(documents, items, key, text)
            .groupBy(F.col(key).alias("_key"))
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"), F.collect_set("items").alias("_items"))
            .select("_key", covered.cast("long").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("_items"))).alias("items")))
    n_words = F.size(split_words(ascii_lower(F.col(text)), MARKS)).cast("long")
    return (documents.drop("n_words", "n_hit", "items", "contaminated").withColumn("n_words", n_words)
            .join(hits, F.col(key) == F.col("_key"), "left").drop("_key")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
