"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its group, for every node that has a link.

    ``links`` has two columns of one type.  In turns, each node hands its greater and its smaller
    neighbours to the smallest node it knows, so chains shrink to a fraction of their length every time.
    A node with very many links is summed up before it is shuffled.  Each turn is checkpointed
    to the cluster's shared folder, and the work ends when a turn changes nothing.
    """
    left, right = links.columns
    pairs = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    seen = None
    while True:
        for upward in (True, False):
            around = pairs.union(pairs.select("root", "node")) if upward else pairs
            least = around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
            moved = around.join(least, "node")
            if upward:  # greater neighbours go to the least one
                pairs = moved.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
            else:  # so do the node itself and its smaller neighbours
                pairs = moved.select("node", F.col("least").alias("root")).union(moved.select(F.col("root").alias("node"), F.col("least").alias("root")))
            pairs = pairs.where("node <> root").distinct()
        pairs = pairs.checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38, 0)"))).first()
        if state == seen:
            return pairs
        seen = state
