"""Connected components of large graphs, by alternating star contractions.

Each step links nodes to the least node they know of and drops links that this
makes needless, until every component is a star around its least node. Steps are
joins and aggregations on single links; no task ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours of each node ``a`` with the least node around it.

    Links point from the greater to the smaller node. With ``larger`` the
    greater neighbours of a node are moved, otherwise the smaller ones.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.distinct()
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` are undirected; loops, repeats and NULLs are ignored. Nodes without
    a link to another are left out.
    """
    links = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
