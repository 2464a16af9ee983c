"""Business reports over the order history and current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.parsing import trim_text
from starloom.operators.joins import lookup_key


def _money_sum():
    # sum() skips NULLs and is NULL when every value is NULL.
    return F.sum("total_amount").alias("total_amount")


def daily_revenue(history: DataFrame) -> DataFrame:
    """Orders and value per order date; orders without a date are left out."""
    return (history.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("n_orders"), _money_sum()))


def _month(col: str):
    return F.trunc(F.col(col), "month").alias("month")


def monthly_revenue_by_category(history: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and value per month and product category as delivered.

    ``products`` is a current table, unique by id, so the category lookup
    never multiplies orders; a popular product is handled by ``lookup_key``.
    """
    rows = (history.where(F.col("order_date").isNotNull())
            .select("product_id", _month("order_date"), "quantity", "total_amount"))
    joined = lookup_key(rows, products, "product_id", "category")
    return (joined.groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("quantity").cast("bigint").alias("units"), _money_sum()))


def revenue_by_payment_method(history: DataFrame) -> DataFrame:
    """Order count, value and value share per payment method text (NULL is a group).

    The share divides by the total over all groups with an unpartitioned window
    over the grouped result, which holds one row per distinct method text, so
    the single task it runs in sees a handful of rows.  (A scalar subquery for
    the total would recompute the history merge's reduce side a second time.)
    """
    g = history.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n_orders"), _money_sum())
    total = F.sum("total_amount").over(Window.partitionBy())
    return g.select("payment_method", "n_orders", "total_amount",
                    (F.try_divide(F.col("total_amount"), total) * 100).alias("share_pct"))


def revenue_by_shipping_city(history: DataFrame) -> DataFrame:
    """Orders and value per shipping city text (NULL is one group)."""
    return history.groupBy("shipping_city").agg(F.count(F.lit(1)).alias("n_orders"), _money_sum())


def status_mix_by_month(history: DataFrame) -> DataFrame:
    """Orders and value per month and normalised status."""
    return (history.where(F.col("order_date").isNotNull())
            .groupBy(_month("order_date"), "status")
            .agg(F.count(F.lit(1)).alias("n_orders"), _money_sum()))


def customer_order_summary(history: DataFrame) -> DataFrame:
    """Per customer: orders, value, and first and last order dates."""
    return history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), _money_sum(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def top_customers_by_revenue(history: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the greatest order value, ties by ascending id.

    The aggregate combines map-side, then Spark keeps a per-partition top k and
    merges them (TakeOrderedAndProject); the rank window runs over k rows.
    """
    g = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"))
    top = g.orderBy(F.desc("total_amount"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_id", "n_orders", "total_amount")


def top_products_by_quantity(history: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units, ties by id, with their trimmed name."""
    g = (history.where(F.col("product_id").isNotNull()).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("n_orders"),
              F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
    top = g.orderBy(F.desc("units"), F.asc("product_id")).limit(k)
    names = products.select("product_id", trim_text("product_name").alias("product_name"))
    joined = lookup_key(top, names, "product_id", "product_name")
    w = Window.orderBy(F.desc("units"), F.asc("product_id"))
    return joined.select(F.row_number().over(w).cast("int").alias("rank"),
                         "product_id", "product_name", "n_orders", "units")


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    """Customers counted by the month of their signup date."""
    return (customers.where(F.col("signup_date").isNotNull()).groupBy(_month("signup_date"))
            .agg(F.count(F.lit(1)).alias("n_customers")))


def customer_cohorts(history: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per cohort month and order month: active customers, their orders and
    order value, and ``months_since_first``.  Orders with a NULL date are left
    out.  The history is first aggregated to one row per customer and month
    (partial aggregation collapses a very active customer on the map side); the
    first month is then a window minimum over at most one row per month of each
    customer, so no window partition grows with the number of orders.
    """
    monthly = (history.where(F.col("order_date").isNotNull())
               .groupBy("customer_id", _month("order_date"))
               .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_month", first)
    return (tagged.groupBy("cohort_month", F.col("month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("n_orders").alias("n_orders"),
                 F.sum("total_amount").alias("total_amount"))
            .select("cohort_month", "order_month",
                    F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
                    "n_customers", "n_orders", "total_amount"))
