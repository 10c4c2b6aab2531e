"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.storage import reliable_checkpoint


def _are_stars(down: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, which itself hangs on none."""
    ends = down.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(down.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("least"))
    return nodes.where("up > 1 or up = 1 and least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node it is connected to) for every node on a link ``(a, b)``.

    Alternates two steps that hang nodes on their lowest neighbour, first
    the higher neighbours of each node and then the lower ones, until the
    links are stars.  The number of steps grows with the logarithm of the
    longest chain, and the number of links never grows.
    """
    down = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _are_stars(down):
        both = down.union(down.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        hung = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = reliable_checkpoint(hung.union(lowest.select("a", F.col("low").alias("b"))).distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(down.select("b", "b").distinct())
