"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.common import stored


def _least(edges: DataFrame, below_only: bool) -> DataFrame:
    """(u, m): the smallest of each node and its neighbours, or of those below it."""
    pairs = edges if below_only else edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` either has just one edge, to its component's smallest node, or is that node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")) \
        .union(edges.select("v", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.filter("down > 0 AND down + up > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (columns ``u``, ``v``) is connected with.

    Edges are hooked onto ever smaller neighbours (large star, then small star) until
    every component is one star. Neighbour lists are never gathered, only their minimum,
    so a node may have any number of edges. The number of rounds grows with the logarithm
    of the longest path.
    """
    star = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .filter("u <> v").distinct(), "edges")
    while not _all_stars(star):
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(star, False), "u").filter("v > u AND v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = _least(large, True)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        star = stored(small, "edges")
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
