"""Exact ranks over all rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``<column>_below``: the number of rows with a strictly smaller value (NULL lowest).

    Rows are counted per value, and the values sorted by ranges, one range per task.  Each task adds
    up its own counts; what lies in earlier ranges is one number per range.  So no task sees
    all rows, and a value that many rows share is one entry.  The ranges are checkpointed.
    """
    own = Window.partitionBy("__range").orderBy(F.col(column).asc_nulls_first())
    values = (df.groupBy(column).agg(F.count("*").alias("__n"))
              .repartitionByRange(F.col(column).asc_nulls_first()).withColumn("__range", F.spark_partition_id()).checkpoint())
    ranges = values.groupBy("__range").agg(F.sum("__n").alias("__all"))
    earlier = ranges.select("__range", (F.sum("__all").over(Window.orderBy("__range")) - F.col("__all")).alias("__earlier"))
    below = (values.withColumn("__own", F.sum("__n").over(own) - F.col("__n")).join(earlier, "__range")
             .select(F.col(column).alias("__value"), (F.col("__own") + F.col("__earlier")).alias(f"{column}_below")))
    return df.join(below, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")
