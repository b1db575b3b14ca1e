"""Connected components of a link table, without a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import settled


def _smallest_neighbour(both: DataFrame) -> DataFrame:
    return both.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  A
    chain halves in each round.  Both steps are an aggregate and a join on the
    node, so a node with very many links is split over tasks.  No links give
    no rows.
    """
    links = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = both.join(_smallest_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        low = _smallest_neighbour(links)
        links = links.join(low, "a").select(F.col("b").alias("a"), F.col("_low").alias("b")).unionByName(low.select("a", F.col("_low").alias("b")))
        links = settled(links.filter("a <> b").distinct(), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
