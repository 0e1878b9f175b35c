"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import materialize


def point_to_lowest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace the links of each node ``a`` by links to the lowest node around it."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(lowest.hint("merge"), "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); component is its lowest node.

    Alternates two steps until nothing changes: every node passes its lowest
    neighbour on to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the largest component, each round is
    written to the shared folder, and only a row count and a checksum reach the
    driver: joins are merged, since a broadcast table would pass through it in every round.  Links to null or to the node itself are ignored.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = point_to_lowest(both, larger_only=True).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("b"))
        small = point_to_lowest(down, larger_only=False).union(lowest).where("a <> b")
        links = materialize(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
