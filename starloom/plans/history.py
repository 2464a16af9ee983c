"""Current tables and the order history: every batch upserted by natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key
from starloom.schemas import NATURAL_KEY


def merge_current(silver_all: DataFrame, entity: str) -> DataFrame:
    """One row per natural key: its row from the latest batch that delivered it."""
    return latest_per_key(silver_all, NATURAL_KEY[entity])


def merge_order_history(silver_orders_all: DataFrame) -> DataFrame:
    """The latest delivered version of every order."""
    return merge_current(silver_orders_all, "orders")


def merge_customer_current(silver_customers_all: DataFrame) -> DataFrame:
    """The latest delivered row of every customer."""
    return merge_current(silver_customers_all, "customers")


def merge_product_current(silver_products_all: DataFrame) -> DataFrame:
    """The latest delivered row of every product."""
    return merge_current(silver_products_all, "products")


def monthly_revenue_restated(silver_orders_all: DataFrame, batches: list[str]) -> DataFrame:
    """Each month's orders and value as known after every one of ``batches`` (sorted).

    A delivered version of an order holds from its batch until the next one that delivers the
    order; it then leaves its month, and the new version enters the month of its own date.
    Versions are summed by month and by the batches between which they hold, and only
    these few sums are repeated for every batch.  So no state of the history is built.
    """
    columns = silver_orders_all.columns
    known = columns[1: columns.index("total_amount") + 1]  # later columns only decide between equals
    picked = silver_orders_all.groupBy("order_id", "batch_id").agg(F.max(F.struct(*known)).alias("own"))
    until = F.lead("batch_id").over(Window.partitionBy("order_id").orderBy("batch_id"))
    sums = (picked.withColumn("until", until).where("own.order_date is not null")
            .groupBy(F.trunc("own.order_date", "month").alias("month"), F.col("batch_id").alias("since"), "until")
            .agg(F.count("*").alias("n"), F.sum("own.total_amount").alias("amount")))
    states = F.filter(F.array(*map(F.lit, batches)).cast("array<string>"),
                      lambda b: (b >= F.col("since")) & (F.col("until").isNull() | (b < F.col("until"))))
    return (sums.withColumn("batch_id", F.explode(states)).groupBy("batch_id", "month")
            .agg(F.sum("n").alias("n_orders"),
                 F.sum(F.when(F.col("since") == F.col("batch_id"), F.col("n")).otherwise(0)).alias("n_from_batch"),
                 F.sum("amount").alias("total_amount")))
