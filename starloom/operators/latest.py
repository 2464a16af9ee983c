"""Latest version per key: the upsert used by current tables and histories.

The kept row for a key is the one from the greatest batch id; among rows of
that batch the greatest when compared column by column (NULL lowest).  That is
``max(struct(batch_id, other columns...))``: an ordinary aggregate, so Spark
combines partially on the map side before the shuffle and a hot key never
lands whole in one task.  Because ``max`` is associative and idempotent,
upserting batches one at a time, all at once, out of order or twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_first: str = "batch_id") -> DataFrame:
    """One row per non-NULL key: the greatest by ``order_first``, then by the columns in order."""
    rest = [c for c in df.columns if c not in (key, order_first)]
    packed = F.struct(*[F.col(c) for c in [order_first] + rest]).alias("__v")
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__v"))
    return agg.select(*[F.col(key) if c == key else F.col("__v")[c].alias(c) for c in df.columns])


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str,
                  order_first: str = "batch_id") -> DataFrame:
    """Merges incoming rows into a current table keyed by ``key``.

    A stored row is replaced only by a row from a greater batch (or a greater row of
    the same batch); re-applying a batch changes nothing.
    """
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return latest_per_key(rows, key, order_first)
