"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Adds the smallest neighbour of ``u`` (or ``u`` itself) to each edge from it."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every node with an edge.

    ``edges`` has two columns of one type.  Neighbours are moved to ever smaller nodes in
    alternating steps until nothing changes, which takes few steps even for long chains.
    Every step is checkpointed to the cluster's shared folder.
    """
    u, v = edges.columns
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _to_smallest(large)
        edges = (small.select("u", F.col("m").alias("v"))
                 .union(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
