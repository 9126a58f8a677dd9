"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point a node's neighbours (the larger, or the smaller ones and itself) to its smallest neighbour.

    The smallest neighbour comes from an aggregation and a join, so a node with
    very many links is combined before the shuffle and split in the join.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Alternating large and small stars shorten all paths until each component is
    one star around its smallest node; the number of rounds grows with the
    logarithm of the component's size. Each round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    mark = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == mark:
            break
        mark = new
        links = _star(_star(links, large=True), large=False).checkpoint()
    return links.union(links.select(F.col("b").alias("a"), "b")).distinct().toDF("node", "component")
