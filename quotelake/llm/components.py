"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import stored



def lowest_neighbours(links: DataFrame) -> DataFrame:
    """For each node ``a``: the least of itself and its neighbours ``b``."""
    return stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")


def is_finished(links: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another node."""
    sides = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("b", F.lit(0), F.lit(1)))
    wrong = sides.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return wrong.where((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node that has a link.

    ``links`` has two columns of node ids, in either order; self-links and
    repeats don't matter. Nodes are hung on their lowest neighbour, alternately
    over larger and smaller neighbours, until all hang on their component's least
    node. Each step is written to the shared folder; none collects a node's neighbours.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a != b")
    links = stored(links.distinct(), "links")
    while not is_finished(links):
        both = stored(links.union(links.select("b", "a")), "both")
        links = stored(both.join(lowest_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .where("a != b"), "large").distinct()
        lowest = lowest_neighbours(links)
        hung = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(stored(hung.union(lowest), "small").where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
