"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.llm.tables import stored


def _hang_on_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """For each node u with neighbours v: link v to the least node among u and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("hub"), F.least("u", "least").alias("least"))
    joined = pairs.join(least, F.col("u") == F.col("hub"))
    if only_larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    up = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return up.where("u != v")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the least reachable node.

    Alternates the large-star and small-star steps until the edges form stars: every round keeps
    the components, no node's neighbours are gathered in memory, and each round starts from stored
    edges. The number of rounds grows with the logarithm of the longest path.
    """
    e = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both, only_larger=True).distinct()
        e = stored(_hang_on_least(large, only_larger=False).distinct(), "links")
        now = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
