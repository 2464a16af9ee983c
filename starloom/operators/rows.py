"""Row filters and stamps."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Drops rows where any listed column is NULL; blank text passes."""
    if not cols:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def run_timestamp(now: datetime | str | None = None) -> Column:
    """One timestamp for a whole run: a pinned value or the query's current time.

    A pinned text or naive time is read as UTC.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


def stamp_batch(df: DataFrame, batch_id: str | None = None, now=None) -> DataFrame:
    """Appends the batch id and the run timestamp ``processed_at``.

    With ``batch_id=None`` an existing ``batch_id`` column is kept as it is,
    so the same cleaning serves one batch or all of them.
    """
    bid = F.lit(batch_id).cast("string") if batch_id is not None else F.col("batch_id")
    body = [c for c in df.columns if c not in ("batch_id", "processed_at")]
    return df.select(*body, bid.alias("batch_id"), run_timestamp(now).alias("processed_at"))


def stamp_dimension(df: DataFrame, now=None) -> DataFrame:
    """Appends equal ``created_at`` and ``updated_at`` run timestamps."""
    ts = run_timestamp(now)
    return df.withColumns({"created_at": ts, "updated_at": ts})


def complete_orders(fact: DataFrame) -> DataFrame:
    """Opt-in filter: keeps fact rows that have a shipping city and a payment method."""
    return require_keys(fact, "shipping_city", "payment_method")
