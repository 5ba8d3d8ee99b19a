"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and a folder of Parquet tables and returns one
row per document or page. Texts and lists are reported as SHA-256 digests in
lower-case hex, so results stay small and can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jaccard_join, licences, page_text, quality, repeated_passages, sentencepiece_codec, sharding, toxicity, url_rules, warc
from ledgerline.sources.storage import new_run_dir
from ledgerline.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.3
URL_RULES = [
    url_rules.UrlRule("allow", "com/"), url_rules.UrlRule("block", "example.com/en/"),
    url_rules.UrlRule("allow", "www.example.com/en/"), url_rules.UrlRule("block", "net/es/"),
    url_rules.UrlRule("block", "net/fr/"),
]


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again.

    Ids carry no begin or end marks. NULL texts count as empty.
    """
    model = sentencepiece_codec.model_file()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_texts(documents, model).drop("text")
    return sentencepiece_codec.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 24 equal shards by their ``doc_id``.

    ``size`` is the text in UTF-8 bytes plus 8 for the id; NULL texts count as
    empty. ``grown_shard`` is the shard after adding a 25th.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(documents, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")


def held_out() -> Column:
    """A quarter of all documents, chosen by id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SubwordModel:
    """Train on a bounded sample of the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.fit(toxicity.training_texts(documents, labels, "doc_id", "text", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.3."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(documents, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and keep those that no quality rule rejects.

    Documents of under 50 words, or with over half their words in repeated runs,
    fail without asking the other rules.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.order_rules(quality.base_measures(documents.limit(quality.SAMPLE_ROWS)), quality.text_rules())
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.base_measures(documents).withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(quality.cascade(rules)).alias("kept"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages of 13 words in every document.

    A document is contaminated if they cover a twentieth of its words.
    """
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.concat_ws(",", "items")).alias("items_sha256"), "contaminated")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL and the pages it is equivalent to."""
    pages = read_table(spark, tables_dir, "pages")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), URL_RULES, url_rules.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are linked by sharing three quarters of their shingles."""
    return jaccard_join.link_texts(read_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once in all documents."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = page_text.extract_text(pages, page_text.learn_weights(pages, "page_id"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find licence notices in every document: how many lines hold one, and of which families."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licences.scan(documents, licences.fit(licences.corpus_lines(documents, "doc_id")))
    return found.select("doc_id", "n_lines", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, storing equal pages once, and read the archives back."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    files = warc.write_archives(warc.mark_revisits(pages, "page_id", "html"), new_run_dir(spark, "archives"), "page_id", "url", "html")
    return warc.read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
