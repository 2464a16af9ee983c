"""Versions of a keyed row over its deliveries, and lookups of the version valid at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def versions(rows: DataFrame, key: str, tracked: list[str], order: str = "batch_id") -> DataFrame:
    """One row per version of each key: the key, ``version`` (from 1), the tracked columns as first
    delivered, ``valid_from`` and ``valid_to`` (the next version's start; NULL for the last).

    A version starts at a key's first delivery and wherever a tracked column differs from the
    delivery before; texts are compared without regard to case, and NULL differs from any value.
    If a delivery holds a key more than once, its greatest row counts (columns in order, NULL
    lowest).  The window runs over one row per key and delivery, whatever the number of rows.
    """
    picked = (rows.where(F.col(key).isNotNull()).groupBy(key, order)
              .agg(F.max(F.struct(*tracked)).alias("now")))
    by_time = Window.partitionBy(key).orderBy(order)
    texts = {f.name for f in rows.schema if isinstance(f.dataType, T.StringType)}

    def differs(column: str):
        now, before = F.col("now")[column], F.col("before")[column]
        if column in texts:
            now, before = F.lower(now), F.lower(before)
        return ~now.eqNullSafe(before)

    changed = reduce(lambda a, b: a | b, map(differs, tracked), F.col("before").isNull())
    starts = picked.withColumn("before", F.lag("now").over(by_time)).where(changed)
    return starts.select(
        key, F.row_number().over(by_time).alias("version"), *[F.col("now")[c].alias(c) for c in tracked],
        F.col(order).alias("valid_from"), F.lead(order).over(by_time).alias("valid_to"))


def lookup_version(facts: DataFrame, history: DataFrame, key: str, at: str, columns: dict[str, str]) -> DataFrame:
    """Adds columns of the version of ``key`` that is valid at ``at``; every fact stays.

    ``columns`` leads from the history's names to the new ones, which are NULL if the key is NULL
    or has no version then.  Versions of a key do not overlap, so no fact is multiplied.  The
    join is on the key with the interval as a further condition: Spark can broadcast a small
    history, and otherwise split the facts of a key that holds a large share of them.
    """
    then = history.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
                          *[F.col(old).alias(new) for old, new in columns.items()])
    valid = (F.col("__from") <= F.col(at)) & (F.col("__to").isNull() | (F.col("__to") > F.col(at)))
    return facts.join(then, (F.col(key) == F.col("__key")) & valid, "left").drop("__key", "__from", "__to")
