"""Changes of a value between consecutive batches of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_changes(df: DataFrame, key: str, order: str, value: str,
                        partition_extra: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of consecutive ``order`` values per key whose ``value`` differs.

    ``df`` holds at most one row per (key, extras, order).  NULL differs from any
    value and equals NULL.  Returns the key, extras, ``prev_order``, ``order``,
    ``old_value`` and ``new_value``.  The window is partitioned by the key, and a
    key has one row per batch, so no partition grows with the data.
    """
    w = Window.partitionBy(key, *partition_extra).orderBy(order)
    with_prev = df.select(
        key, *partition_extra, order, value,
        F.lag(order).over(w).alias("prev_order"),
        F.lag(value).over(w).alias("old_value"),
    )
    return (
        with_prev.where(F.col("prev_order").isNotNull() & ~F.col(value).eqNullSafe(F.col("old_value")))
        .select(key, *partition_extra, "prev_order", order, "old_value",
                F.col(value).alias("new_value"))
    )
