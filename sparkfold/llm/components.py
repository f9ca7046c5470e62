"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkfold.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``); root is its component's least node.

    Links are turned by turns towards the least neighbour on both sides of every node until
    each node points at its root. Each turn only joins links with one minimum per node, so no
    neighbourhood is gathered in one place, and the number of turns grows with the logarithm
    of the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .distinct())
        lower = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lower, "a")
        links = saved(smaller.select("a", F.col("m").alias("b"))
                             .union(smaller.where("b != m").select("b", "m")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
