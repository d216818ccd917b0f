"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chainframe.llm.text import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Every (u, v) with the smallest v of its u, or u itself where that is smaller."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(low, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``links(u, v)`` to ``(node, root)``: the smallest node reachable from each linked node.

    Each step halves the distance to the root, so the number of steps grows
    with the logarithm of the longest chain.  Nodes without a link to another
    node are not returned; null ends and self-links are ignored.
    """
    edges = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _to_smallest(large)
        small = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            near.select("u", F.col("low").alias("v"))).where("u <> v").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
