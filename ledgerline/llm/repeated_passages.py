"""Remove every passage of a given length that occurs more than once in a corpus.

A suffix array of the whole corpus would show all repeats, but no task can hold
it. So passages are first dealt out by content. The least n-gram hash inside a
passage is its anchor; equal passages have equal anchors. Neighbouring passages
with one anchor form a stretch of text. Stretches whose anchor occurs once are
unique. The others meet by anchor, equal ones collapse into one, and a suffix
array over the different ones finds what they share. Where a line stands in very
many texts, too many different stretches have one anchor for a task to hold;
their passages are dealt out by all their bytes and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import mix
from ledgerline.llm.suffix_array import repeated_starts
from ledgerline.sources.storage import cut_lineage

#: Bytes of an n-gram.
GRAM = 32
#: Occurrences from which an anchor is refined by the next n-grams of its passages.
COMMON = 20_000
#: Bytes of text that a task works on at a time.
BLOCK = 2_000_000
#: Bytes from which stretches with different anchors are no longer compared at once.
TOGETHER = 500_000
#: Bytes of spans up to which every task gets all of them.
SENT_TO_ALL = 30_000_000

_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = np.uint64(0xFFFFFF)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    values, width = _OF_BYTE[data], 1
    while width < GRAM:
        values = values[:-width] * np.uint64(0xFF51AFD7ED558CCD + 2 * width) + values[width:]
        width *= 2
    return mix(values)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _anchors(grams: np.ndarray, length: int) -> np.ndarray:
    """Place of the least n-gram in each passage of ``length`` bytes; the first of equals."""
    marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    return (_least(marked, length - GRAM + 1) & _PLACE).astype(np.int64)


def _stretches(texts: list[bytes], length: int) -> pd.DataFrame:
    """Stretches of passages with one anchor: index of the text, ``anchor``, ``at`` and ``size`` in bytes."""
    columns = {"text": [], "anchor": [], "at": [], "size": []}
    for i, text in enumerate(texts):
        for begin in range(0, max(len(text) - length + 1, 0), BLOCK):
            data = np.frombuffer(text, np.uint8)[begin:begin + BLOCK + length - 1]
            grams = _grams(data)
            place = _anchors(grams, length)
            first = np.flatnonzero(np.diff(place, prepend=-1))
            columns["text"].append(np.full(len(first), i))
            columns["anchor"].append(grams[place[first]].astype(np.int64))
            columns["at"].append(first + begin)
            columns["size"].append(np.diff(np.append(first, len(place))) + length - 1)
    return pd.DataFrame({name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in columns.items()})


def _refined(text: bytes, anchor: int, length: int, levels: int) -> Iterator[tuple[int, int, int]]:
    """Cut a stretch where the next ``levels`` least n-grams of its passages change: anchor, start and size."""
    data = np.frombuffer(text, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(_grams(data), length - GRAM + 1)
    least = np.sort(windows, axis=1)[:, 1:1 + levels]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]).any(axis=1)]))
    finer = mix(least[first].sum(axis=1, dtype=np.uint64) + np.uint64(anchor & 0xFFFFFFFFFFFFFFFF)).astype(np.int64)
    yield from zip(finer.tolist(), first.tolist(), (np.diff(np.append(first, len(least))) + length - 1).tolist())


def _passages(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Every passage of each ``content``: where it starts, and a hash of all its bytes."""
    sizes = rows["content"].map(len).to_numpy()
    grams = _grams(np.frombuffer(b"".join(rows["content"]), np.uint8))
    own = np.repeat(np.arange(len(rows)), sizes - length + 1)
    at = np.arange(len(own)) - np.searchsorted(own, own)
    first = (np.cumsum(sizes) - sizes)[own] + at
    passage = np.zeros(len(own), np.uint64)
    for step in [*range(0, length - GRAM, GRAM), length - GRAM]:
        passage = mix(passage * np.uint64(0x9E3779B97F4A7C15) + grams[first + step])
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[own], "name": rows["name"].to_numpy()[own],
                         "at": at, "passage": passage.astype(np.int64)})


def _counted(contents: DataFrame, length: int) -> DataFrame:
    """What :func:`_shared` finds, for anchors with more different contents than a task can hold."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                yield _passages(batch.iloc[start:start + 2_000], length)

    contents = cut_lineage(contents)
    passages = cut_lineage(contents.select("anchor", "name", "content").mapInPandas(deal, "anchor long, name long, at int, passage long"))
    repeated = passages.groupBy("anchor", "passage").count().where("count > 1").select("anchor", "passage")
    found = passages.join(repeated, ["anchor", "passage"]).select("anchor", "name", F.col("at").alias("begin"), (F.col("at") + length).alias("end"))
    twice = contents.where("times > 1").select("anchor", "name", F.lit(0).alias("begin"), F.length("content").alias("end"))
    return found.unionByName(twice)


def _utf8(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def repeated_spans(df: DataFrame, key: str, text: str, length: int, common: int = COMMON, together: int = BLOCK) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that start more than once in all texts.

    Returns ``key`` and ``spans``, a sorted array of ``begin`` and ``end`` (excluded)
    that neither touch nor overlap, for texts that have any. ``key`` must be unique.
    A task compares at most ``together`` bytes of different stretches with one anchor.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages need {2 * GRAM} bytes or more")
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _stretches(_utf8(batch["text"]), length)
            found.insert(0, "key", batch["key"].to_numpy()[found.pop("text")])
            yield found

    stretches = cut_lineage(texts.mapInPandas(find, f"key {kind}, anchor long, at int, size int"))
    repeated = cut_lineage(stretches.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"))
    levels = F.when(F.col("times") >= common, F.ceil(F.log2(F.col("times") / F.lit(common))) + 1).otherwise(0).cast("int")
    wanted = (stretches.join(repeated, "anchor").groupBy("key")
              .agg(F.collect_list(F.struct("anchor", "at", "size", levels.alias("levels"))).alias("stretches")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for owner, data, parts in zip(batch["key"], _utf8(batch["text"]), batch["stretches"]):
                for part in parts:
                    own = data[part["at"]:part["at"] + part["size"]]
                    finer = _refined(own, part["anchor"], length, part["levels"]) if part["levels"] else [(part["anchor"], 0, len(own))]
                    rows += [(owner, anchor, part["at"] + at, own[at:at + size]) for anchor, at, size in finer]
                    if len(rows) >= BLOCK // length:
                        yield pd.DataFrame(rows, columns=["key", "anchor", "at", "content"])
                        rows = []
            yield pd.DataFrame(rows, columns=["key", "anchor", "at", "content"])

    pieces = cut_lineage(texts.join(wanted, "key").mapInPandas(cut, f"key {kind}, anchor long, at int, content binary")
                         .withColumn("name", F.xxhash64("content", F.length("content"))).withColumn("size", F.length("content")))
    # Few anchors can reach the limit, so all tasks get them.
    large = cut_lineage(pieces.groupBy("anchor", "name").agg(F.max("size").alias("size"))
                        .groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > together).select("anchor"))

    def contents(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("anchor", "name").agg(F.count("*").alias("times"), F.min("content").alias("content"))

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches):
            yield _shared(group, length)

    any_large = not large.isEmpty()
    held = pieces.join(F.broadcast(large), "anchor", "left_anti") if any_large else pieces
    shared = contents(held).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        share, "anchor long, name long, begin int, end int")
    if any_large:
        shared = shared.unionByName(_counted(contents(pieces.join(F.broadcast(large), "anchor", "left_semi")), length))
    spans = pieces.select("key", "anchor", "name", "at").join(shared, ["anchor", "name"])
    spans = spans.groupBy("key").agg(F.sort_array(F.collect_list(
        F.struct((F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end")))).alias("found"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "spans": [_merged(found) for found in batch["found"]]})

    return spans.mapInPandas(merge, f"key {kind}, spans array<struct<begin:int,end:int>>").withColumnRenamed("key", key)


def _with_spans(df: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``df`` with the repeated spans of each text as ``_spans``, NULL without any.

    Spans go to every task only if all of them together are known to be small.
    """
    spans = cut_lineage(repeated_spans(df, key, text, length).select(F.col(key).alias("_key"), F.col("spans").alias("_spans")))
    small = (spans.agg(F.sum(F.size("_spans") * 8 + 40)).first()[0] or 0) <= SENT_TO_ALL
    return df.join(F.broadcast(spans) if small else spans, F.col(key) == F.col("_key"), "left").drop("_key")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, in blocks that never part an anchor."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            part = batch.iloc[start:start + 1_000]
            held.append(part)
            size += part["content"].map(len).sum()
            if size >= TOGETHER:
                rows = pd.concat(held)
                ready = (rows["anchor"] != rows["anchor"].iloc[-1]).to_numpy()
                if ready.any():
                    yield rows[ready]
                    rows = rows[~ready]
                held, size = [rows], rows["content"].map(len).sum()
    if held:
        yield pd.concat(held)


def _shared(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of each different content that others have too; all of it if it occurs twice."""
    twice = (rows["times"] > 1).to_numpy()
    # What occurs twice is repeated as a whole; what is alone with its anchor has nothing to share.
    compared = rows["anchor"].duplicated(keep=False).to_numpy()
    out = [pd.DataFrame({"anchor": rows["anchor"][twice], "name": rows["name"][twice], "begin": 0, "end": rows["content"][twice].map(len)})]
    rows = rows[compared]
    if len(rows) and not twice[compared].all():
        sizes = rows["content"].map(len).to_numpy()
        data = np.frombuffer(b"\0".join(rows["content"]) + b"\0", np.uint8)
        ends = np.cumsum(sizes + 1) - 1
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes + 1)
        starts = repeated_starts(data, np.repeat(ends.astype(np.int32), sizes + 1) - np.arange(len(data), dtype=np.int32), length)
        edge = np.diff(np.concatenate([[False], starts, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        own = owner[first]
        once = ~twice[compared][own]
        first, last, own = first[once], last[once], own[once]
        base = ends[own] - sizes[own]
        out.append(pd.DataFrame({"anchor": rows["anchor"].to_numpy()[own], "name": rows["name"].to_numpy()[own],
                                 "begin": first - base, "end": last - base + length}))
    return pd.concat(out)


def _merged(found: list) -> list[dict]:
    spans: list[dict] = []
    for span in found:
        if spans and span["begin"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append({"begin": span["begin"], "end": span["end"]})
    return spans


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    Strings are judged on the texts as they come in, and all their occurrences
    go. NULL counts as empty. Columns of these names are replaced.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    found = _with_spans(df.drop("kept", "n_bytes", "n_removed", "n_spans"), key, text, length)
    # What lies between the end of one span and the begin of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda span: span["end"]))
    begins = F.concat(F.transform("_spans", lambda span: span["begin"]), F.array(F.length("_body")))
    between = F.zip_with(ends, begins, lambda end, begin: F.hex(F.substring(F.col("_body"), end + 1, begin - end)))
    return (found.withColumn("_body", body)
            .withColumn("kept", F.when(F.col("_spans").isNull(), F.col("_body")).otherwise(F.unhex(F.concat_ws("", between))))
            .withColumn("n_bytes", F.length("_body").cast("long"))
            .withColumn("n_removed", (F.length("_body") - F.length("kept")).cast("long"))
            .withColumn("n_spans", F.greatest(F.coalesce(F.size("_spans"), F.lit(0)), F.lit(0)).cast("long"))
            .drop("_body", "_spans"))


def remove_from_text(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``df`` with its repeated passages cut out of ``text``; a character that loses a byte goes whole.

    All rows stay, also those that lose their whole text. NULL stays NULL.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for whole, spans in zip(batch.column(text).to_pylist(), batch.column("_spans").to_pylist()):
                data, at, parts = whole.encode(), 0, []
                for span in spans:
                    parts.append(data[at:span["begin"]].decode(errors="ignore"))
                    at = span["end"]
                left.append("".join([*parts, data[at:].decode(errors="ignore")]))
            columns = {name: batch.column(name) for name in schema.names} | {text: pa.array(left, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = df.schema
    found = _with_spans(df, key, text, length)
    whole = found.where("_spans is null").drop("_spans")
    return whole.unionByName(found.where("_spans is not null").mapInArrow(cut, schema))
