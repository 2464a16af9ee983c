"""Dimensions that keep every version, and an order fact linked to the versions of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.parsing import normalize_text, trim_text
from starloom.operators.latest import latest_per_key
from starloom.operators.versions import lookup_version, versions

CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone_number", "city", "signup_date"]
PRODUCT_TRACKED = ["product_name", "category", "price", "supplier"]


def _history(silver: DataFrame, key: str, surrogate: str, tracked: list[str], parsers: dict) -> DataFrame:
    tidy = silver.select(key, "batch_id", *[parsers[c](c).alias(c) if c in parsers else c for c in tracked])
    return versions(tidy, key, tracked).select(surrogate_key(key).alias(surrogate), "*")


def dim_customers_history(silver: DataFrame) -> DataFrame:
    """Every version of every customer; changed logins, case or edge spaces start none."""
    parsers = dict.fromkeys(["first_name", "last_name", "phone_number", "city"], trim_text) | {"email": normalize_text}
    return _history(silver, "customer_id", "customer_key", CUSTOMER_TRACKED, parsers)


def dim_products_history(silver: DataFrame) -> DataFrame:
    """Every version of every product, its price included; changed stock, case or edge spaces start none."""
    parsers = dict.fromkeys(["product_name", "category", "supplier"], trim_text)
    return _history(silver, "product_id", "product_key", PRODUCT_TRACKED, parsers)


def fact_orders_point_in_time(silver_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The latest row of every order with the customer and product versions of its first delivery.

    Later batches change the versions only of orders that they deliver with another customer or product.
    """
    # Versions are looked up with an order's ids alone, so that whole orders are dealt out once, by order id.
    ids = silver_orders.select("order_id", "batch_id", "customer_id", "product_id")
    then = (ids.where("order_id is not null").groupBy("order_id")
            .agg(F.min("batch_id").alias("first_batch_id"), F.max(F.struct("batch_id", "customer_id", "product_id")).alias("last"))
            .select("order_id", "first_batch_id", "last.customer_id", "last.product_id"))
    then = lookup_version(then, products, "product_id", "first_batch_id", {"version": "product_version"}).drop("product_id")
    then = lookup_version(then, customers, "customer_id", "first_batch_id", {"version": "customer_version"}).drop("customer_id")
    orders = latest_per_key(silver_orders, "order_id").join(then, "order_id").withColumns({
        f"{name}_key": F.when(F.col(f"{name}_version").isNotNull(), surrogate_key(f"{name}_id")) for name in ("customer", "product")})
    return orders.select(
        surrogate_key("order_id").alias("order_key"), "order_id", "customer_key", "customer_version", "product_key",
        "product_version", "order_date", "quantity", "unit_price", "total_amount", "status", "payment_method",
        "shipping_city", "first_batch_id", "batch_id")
