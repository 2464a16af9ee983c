"""Session settings that the plans rely on.

Adaptive execution broadcasts small sides at run time, merges small shuffle partitions and
splits the partition of a hot key (a guest-checkout customer can hold a large share of all
orders).  Times are read and written as UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Applies the settings to a session builder."""
    return builder.config(map=SETTINGS)
