"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b): the smallest id reachable.

    Each pass hangs the neighbours of every node on the smallest of them, first
    the larger neighbours and then the smaller ones, until each component is a
    star around its smallest id. That takes a number of passes that grows with
    the logarithm of the longest chain. Links from an id to itself are ignored.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state
        # Minima are stored, so that a node with very many links can be split in the join.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest-neighbours")
        edges = stored(both.join(lowest, "u").filter("v > u")
                       .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "larger-neighbours")
        lowest = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest-neighbours")
        hung = edges.join(lowest, "u")
        edges = stored(lowest.select("u", F.col("low").alias("v"))
                       .unionByName(hung.filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                       .distinct(), "smaller-neighbours")
