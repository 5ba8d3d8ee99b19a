"""Exact similarity join of texts by their word shingles, with the groups it links.

Texts link when they share three quarters of their shingles. All shingles have
one order, rare ones first. Two linked texts must share many of the first
shingles of both, so only these prefixes are indexed, and the rest of every list
is skipped by its position. What is known of one text is used for those like it:

* texts with the same shingles are one set,
* each set is first compared with the best representative that its index lists
  name; once linked, it shares the answers of its group,
* only lists on which several groups meet are read again. A set that shares enough
  of its prefix with a group is counted once against what most of its members
  hold; what each member adds and lacks then gives the answer for that member.

Every comparison that decides is made on the whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import shingle_sets
from ledgerline.sources.storage import cut_lineage

#: Cells of the frequency sketch, whatever the number of shingles, and parts in which it is added up.
CELLS = 1 << 21
PARTS = 32
_TO_CELL = np.uint64(64 - CELLS.bit_length() + 1)
#: Sets, of some 50 bytes each, up to which every task gets their keys.
SENT_TO_ALL = 500_000
#: Pairs of sets, of two numbers each, up to which every task gets them.
PAIRS_TO_ALL = 2_000_000
#: Sizes of sets in one class differ by this factor at most.
CLASS = 1.05
#: Shingles of group members that a task holds at a time, and sets that one task compares with them.
TOGETHER = 400_000
ASKING = 2_000
#: Keys over which the rows of a group are spread when they are joined by group.
SPREAD = 16
#: Texts that are hashed at a time.
TEXTS = 400


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            rows = batch.iloc[start:start + TEXTS]
            yield rows, shingle_sets(rows["text"].tolist())


def _set_name(own: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; ``own`` is sorted."""
    if not len(own):
        return None
    weight = np.arange(1, len(own) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    return int((own * weight).sum(dtype=np.uint64).astype(np.int64))


def _sign(own: np.ndarray) -> bytes:
    """A bit for each of at least ``4 * len(own)`` cells: whether it holds an odd number of shingles.

    A shingle that only one of two sets has changes one bit, so sets differ in at
    least as many shingles as their signs do in bits.
    """
    cells = 1 << max(4 * len(own) - 1, 63).bit_length()
    return np.packbits(np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1, bitorder="little").tobytes()


def _folded(sign: bytes, size: int) -> np.ndarray:
    """``sign`` as the set would have it over ``size`` bytes of cells."""
    return np.bitwise_xor.reduce(np.frombuffer(sign, np.uint64).reshape(-1, size // 8), axis=0)


def _sets_and_order(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``set``, ``size`` and ``sign`` of every text, and how common the shingles of each cell are.

    The second is a sketch of all texts: powers of two over the average. It has a
    fixed size and only orders shingles, so cells that different shingles share
    cost time, not links.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.int64)
        for rows, sets in _texts(batches):
            cells += np.bincount((np.concatenate(sets) >> _TO_CELL).astype(np.int64), minlength=CELLS)
            yield pd.DataFrame({"key": rows["key"].astype("Int64"), "set": pd.array([_set_name(own) for own in sets], "Int64"),
                                "size": [len(own) for own in sets], "sign": [_sign(own) for own in sets], "part": None, "cells": None})
        yield pd.DataFrame({"key": pd.array([None] * PARTS, "Int64"), "set": pd.array([None] * PARTS, "Int64"), "size": 0, "sign": None,
                            "part": range(PARTS), "cells": [zlib.compress(p.astype(np.int32).tobytes(), 1) for p in np.split(cells, PARTS)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // PARTS, np.int64)
        for cells in group["cells"]:
            total += np.frombuffer(zlib.decompress(cells), np.int32)
        return pd.DataFrame({"part": group["part"].iloc[:1], "cells": [total.tobytes()]})

    both = cut_lineage(texts.mapInPandas(read, "key long, set long, size int, sign binary, part int, cells binary"))
    rows = both.where("part is not null").select("part", "cells").groupBy("part").applyInPandas(add, "part int, cells binary").collect()
    total = np.concatenate([np.frombuffer(r["cells"], np.int64) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(CELLS)])
    order = np.log2(np.maximum(total / max(total.mean(), 1), 1)).astype(np.uint8)
    return both.where("part is null").select("key", "set", "size", "sign"), order


def _prefix(size: Column) -> Column:
    return size - F.ceil(size * 3 / F.lit(4)) + 1


def _index(texts: DataFrame, order: np.ndarray) -> DataFrame:
    """A row for each text and ``shingle`` of its prefix, with its ``set`` and ``size``."""
    shared = texts.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = shared.value
        for _, sets in _texts(batches):
            prefixes = []
            for own in sets:
                first = len(own) - -(-3 * len(own) // 4) + 1 if len(own) else 0
                rank = common[(own >> _TO_CELL).astype(np.int64)].astype(np.uint64) << np.uint64(58) | own >> np.uint64(6)
                prefixes.append((np.partition(rank, first - 1) if first else rank)[:first].astype(np.int64))
            times = [len(prefix) for prefix in prefixes]
            yield pd.DataFrame({"set": np.repeat(np.array([_set_name(own) or 0 for own in sets], np.int64), times),
                                "size": np.repeat(np.array([len(own) for own in sets], np.int32), times), "shingle": np.concatenate(prefixes)})

    return texts.select("text").mapInPandas(run, "set long, size int, shingle long")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of ``pairs`` of sets ``a``, ``b``, those whose whole texts link.

    Most sets are in no pair, so texts are picked where they lie and only those picked are shuffled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                rows = batch.iloc[start:start + TEXTS]
                keep = []
                for x, y in zip(shingle_sets(rows["text_a"].tolist()), shingle_sets(rows["text_b"].tolist())):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= 75 * (len(x) + len(y) - common))
                yield rows.loc[keep, ["a", "b"]]

    pairs = cut_lineage(pairs)
    wanted = F.broadcast(pairs) if pairs.count() <= PAIRS_TO_ALL else pairs
    a = texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")).join(wanted, "a")
    b = texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")).join(wanted.select("b"), "b", "left_semi")
    return a.join(b, "b").select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def _grouped(lists: DataFrame, links: DataFrame) -> DataFrame:
    """``lists`` with the ``group`` of each set under ``links``."""
    groups = connected_components(links)
    return (lists.join(groups, F.col("set") == F.col("node"), "left")
            .withColumn("group", F.coalesce("component", "set")).drop("node", "component"))


def _needed(size_x: Column, size_y: Column) -> Column:
    """How many shingles the prefixes of two sets share at least if the sets link.

    Linked sets share three sevenths of the sum of their sizes. What lies behind
    the prefixes can't make up for more than its length.
    """
    return F.ceil((size_x + size_y) * 3 / F.lit(7)) - F.greatest(size_x - _prefix(size_x), size_y - _prefix(size_y))


def _near(size_x: Column, size_y: Column) -> Column:
    """Whether the sizes of two sets let them link."""
    return 4 * F.least(size_x, size_y) >= 3 * F.greatest(size_x, size_y)


def _best_partners(lists: DataFrame) -> DataFrame:
    """Pairs of each set with the representative that most of its lists name.

    A list is represented by the set that shares most of its own prefix with any
    others: among edited copies, that is the one closest to all.
    """
    central = lists.groupBy("set").agg((F.count("*") / _prefix(F.first("size"))).alias("central"))
    best = F.struct("central", "set", "size")
    chosen = lists.join(central, "set").groupBy("shingle").agg(F.max(best).alias("best"))
    named = (lists.join(chosen, "shingle").select("set", "size", F.col("best.set").alias("other"), F.col("best.size").alias("other_size"))
             .where((F.col("set") != F.col("other")) & _near(F.col("size"), F.col("other_size"))).groupBy("set", "size", "other", "other_size").count()
             .where(F.col("count") >= _needed(F.col("size"), F.col("other_size"))))
    return named.groupBy(F.col("set").alias("a")).agg(F.max_by("other", F.struct("count", "other")).alias("b"))


def _between_groups(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which sets may link with sets of other groups, and the sets that they ask.

    Sets of a group whose sizes are alike form a class, cut into blocks that a
    task can hold. A set asks whole classes: on so many of its lists does any
    member appear. Its longest lists are skipped, as many as a link can spare.
    Always the set of the smaller group asks, and never one of the same group.
    """
    sets = (lists.select("set", "group").distinct().groupBy("group").agg(F.count("*").alias("sets")).where("sets > 1")
            .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    meeting = (lists.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("length"))
               .where("low < high").select("shingle", "length"))
    own = Window.partitionBy("set")
    live = cut_lineage(
        lists.join(meeting, "shingle").withColumn("spread", F.pmod(F.xxhash64("set"), F.lit(SPREAD)).cast("int"))
        .join(sets, ["group", "spread"], "left").select(
            "shingle", "set", "size", "group", F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), F.col("group").alias("id")).alias("rank"),
            F.floor(F.log(CLASS, F.col("size"))).cast("int").alias("class"),
            F.row_number().over(own.orderBy("length", "shingle")).alias("nth"), F.count("*").over(own).alias("lists"))
        .withColumn("blocks", F.ceil(F.col("rank.sets") * F.pow(F.lit(CLASS), F.col("class") + 1) / F.lit(TOGETHER)).cast("int")))

    classes = live.select("shingle", F.col("group").alias("of"), "class", "blocks", F.col("rank").alias("other")).distinct()
    # The fewest shingles that a member could need: at either end of the sizes that its class has and a link allows.
    least = F.greatest(F.floor(F.pow(F.lit(CLASS), F.col("class"))) - 1, F.floor(F.col("size") * 3 / F.lit(4)))
    most = F.least(F.ceil(F.pow(F.lit(CLASS), F.col("class") + 1)) + 1, F.ceil(F.col("size") * 4 / F.lit(3)))
    needed = F.greatest(F.least(_needed(F.col("size"), least), _needed(F.col("size"), most)) - 1, F.lit(1))
    # Of the lists that a link needs, half may be among those skipped.
    spared = F.floor(needed / F.lit(2))
    asking = (live.drop("class", "blocks").join(classes, "shingle")
              .where((F.col("rank") < F.col("other")) & (least <= most) & (F.col("lists") >= needed) & (F.col("nth") <= F.col("lists") - spared))
              .groupBy("set", "size", "of", "class", "blocks").count().where(F.col("count") >= needed - spared)
              .select("set", "of", "class", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    asked = live.select("set", F.col("group").alias("of"), "class", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("block")).distinct()
    return asking, asked


def _common_and_deltas(members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of ``members``, which of them most hold, and for each shingle the members that differ from most.

    The members of shingle ``i`` stand from ``edges[i]`` to ``edges[i + 1]``.
    """
    owner = np.repeat(np.arange(len(members)), [len(own) for own in members])
    known, shingle = np.unique(np.concatenate(members), return_inverse=True)
    common = 2 * np.bincount(shingle) > len(members)
    usual = common[shingle]
    held = np.zeros((common.sum(), len(members)), bool)
    held[(np.cumsum(common) - 1)[shingle[usual]], owner[usual]] = True
    lacking, who = np.nonzero(~held)
    place = np.concatenate([np.flatnonzero(common)[lacking], shingle[~usual]])
    order = np.argsort(place, kind="stable")
    return known, common, np.searchsorted(place[order], np.arange(len(known) + 1)), np.concatenate([who, owner[~usual]])[order]


def _shared_with_each(own: np.ndarray, known: np.ndarray, common: np.ndarray, edges: np.ndarray, who: np.ndarray, members: int) -> np.ndarray:
    """How many shingles ``own`` shares with each member: one count for all, mended by what each adds and lacks."""
    at = np.searchsorted(known, own)
    at = at[known.take(at, mode="clip") == own]
    times = edges[at + 1] - edges[at]
    places = np.repeat(edges[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
    return common[at].sum() + np.bincount(who[places], np.repeat(np.where(common[at], -1, 1), times), members)


BLOCK = ["of", "class", "block"]
PLACE = [*BLOCK, "part"]


def _meet(asking: DataFrame, asked: DataFrame, content: DataFrame) -> DataFrame:
    """Members of each block, then the sets that ask it, in one task and with their ``content``."""
    parts = cut_lineage(asking.groupBy(BLOCK).agg(F.ceil(F.count("*") / F.lit(ASKING)).cast("int").alias("parts")))
    # Members go to every part of those who ask. Most blocks have one.
    members = asked.join(parts, BLOCK).select(*BLOCK, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"), "set")
    asking = asking.join(parts.where("parts > 1"), BLOCK, "left").select(
        *BLOCK, F.pmod(F.xxhash64("set"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"), F.lit(True).alias("asks"), "set")
    # Written first, so the join knows how few they may be and need not shuffle all contents.
    return cut_lineage(members.unionByName(asking)).join(content, "set").repartition(*PLACE).sortWithinPartitions(*PLACE, "asks")


def _with_members(rows: pd.DataFrame, contents: list, held: dict) -> Iterator[tuple[tuple, int, object, dict]]:
    """Each set that asks, with its place, its content and the members ``held`` of its block, if there are any."""
    for place, asks, name, own in zip(zip(*(rows[c].tolist() for c in PLACE)), rows["asks"].tolist(), rows["set"].tolist(), contents):
        if place != held.get("place"):
            held.clear()
            held.update(place=place, names=[], members=[])
        if not asks:
            held["names"].append(name)
            held["members"].append(own)
        elif held["members"]:
            yield place, name, own, held


def _hopeful(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sets whose signs let them link with a member of the block they ask."""
    held: dict = {}
    for batch in batches:
        found = []
        for place, name, (size, sign), block in _with_members(batch, list(zip(batch["size"].tolist(), batch["sign"])), held):
            if "signs" not in block:
                block["cells"] = min(len(own) for _, own in block["members"])
                block["signs"] = np.array([_folded(own, block["cells"]) for _, own in block["members"]])
                block["sizes"] = np.array([size for size, _ in block["members"]])
            cells = min(block["cells"], len(sign))
            signs = block["signs"] if cells == block["cells"] else np.array([_folded(own.tobytes(), cells) for own in block["signs"]])
            differ = np.bitwise_count(signs ^ _folded(sign, cells)).sum(axis=1, dtype=np.int64)
            # Linked sets differ in a seventh of the sum of their sizes at most.
            if (7 * differ <= size + block["sizes"]).any():
                found.append((name, *place[:3]))
        yield pd.DataFrame(found, columns=["set", *BLOCK])


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A link ``a``, ``b`` for each set that links with a member of the block it asks."""
    held: dict = {}
    for batch in batches:
        links = []
        for rows, sets in _texts([batch]):
            for _, name, own, block in _with_members(rows, sets, held):
                if "deltas" not in block:
                    block["deltas"] = _common_and_deltas(block["members"])
                    block["sizes"] = np.array([len(member) for member in block["members"]])
                shared = _shared_with_each(own, *block["deltas"], len(block["members"]))
                near = np.flatnonzero(100 * shared >= 75 * (len(own) + block["sizes"] - shared))
                if len(near):
                    links.append((name, block["names"][near[0]]))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_between_groups(lists: DataFrame, signs: DataFrame, whole: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between sets of different groups: at least one for each set and block of a class that link.

    Only sets whose signs leave hope are compared by their texts.
    """
    asking, asked = _between_groups(lists)
    hopeful = _meet(cut_lineage(asking), asked, signs).mapInPandas(_hopeful, "set long, of long, class int, block int")
    return _meet(cut_lineage(hopeful), asked, whole).mapInPandas(_links, "a long, b long")


def link_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every ``key`` with its number of shingles and the least key of its group.

    Returns ``key``, ``n_shingles`` and ``component_id``. Groups are connected by
    links; texts without words link with nothing. ``key`` must be a unique integer.
    """
    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    members, order = _sets_and_order(texts)
    # One shuffle by shingle serves to find the lists that several sets share and to drop repeats from them.
    of_list = Window.partitionBy("shingle")
    lists = cut_lineage(_index(texts, order).repartition("shingle")
                        .withColumn("low", F.min("set").over(of_list)).withColumn("high", F.max("set").over(of_list))
                        .where("low < high").drop("low", "high").distinct())

    sets = cut_lineage(members.join(lists.select("set").distinct(), "set").groupBy("set").agg(F.min("key").alias("key")))
    signs = members.join(sets.select("key"), "key").select("set", "size", "sign")
    whole = cut_lineage(texts.join(F.broadcast(sets) if sets.count() <= SENT_TO_ALL else sets, "key").select("set", "text"))
    links = cut_lineage(_linked(_best_partners(lists), whole))
    further = cut_lineage(_links_between_groups(cut_lineage(_grouped(lists, links)), signs, whole))

    grouped = cut_lineage(_grouped(members.drop("sign"), links.unionByName(further)))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("key").alias("least"))
    return grouped.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))
