"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.landing import landed


def _towards_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """One step of the star method on links ``a > b``: neighbours move to the least node among them.

    With ``smaller_only`` a node hands its smaller neighbours on, otherwise its larger ones.
    """
    if smaller_only:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        found = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("b"), F.least("a", "near").alias("least"))
        found = links.join(least, "b").select("a", F.col("least").alias("b"))
        # A node's own link to its least neighbour, where that is smaller than the node.
        found = found.unionByName(least.where("least < b").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return found.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest id that links lead to.  Larger and smaller
    neighbours are moved to the least one in turn until every component is a
    star around its smallest node, which takes a few rounds even for long
    chains.  A node with very many links is never gathered in one place.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    stars = landed(pairs, "links")
    before, now = None, stars.select(size).first()[0]
    while now != before:
        before = now
        stars = landed(_towards_least(_towards_least(stars, False), True), "links")
        now = stars.select(size).first()[0]
    nodes = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
