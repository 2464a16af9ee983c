"""Bronze -> Silver cleaning and the quarantine of rows it drops or cannot parse.

The same cleaning serves one batch (``batch_id`` given: the batch is selected
and stamped) or every batch at once (``batch_id=None``: each row keeps the id of
the batch that delivered it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import (
    normalize_text,
    parse_date,
    parse_int,
    parse_money,
    parse_number,
)
from starloom.operators.columns import snake_case_columns
from starloom.operators.rows import require_keys, stamp_batch
from starloom.schemas import BRONZE_COLUMNS, REQUIRED_KEYS


def select_batch(bronze: DataFrame, batch_id: str | None) -> DataFrame:
    """Rows of one batch when an id is given and the frame carries batch ids."""
    if batch_id is not None and "batch_id" in bronze.columns:
        return bronze.where(F.col("batch_id") == F.lit(batch_id))
    return bronze


def _typed_bronze(bronze: DataFrame, entity: str, parsers: dict) -> DataFrame:
    cols = [parsers[c](F.col(c)).alias(c) if c in parsers else F.col(c)
            for c in BRONZE_COLUMNS[entity]]
    if "batch_id" in bronze.columns:
        cols.append(F.col("batch_id"))
    return bronze.select(*cols)


_PARSERS = {
    "customers": {"SignupDate": parse_date, "LastLoginDate": parse_date},
    "products": {"Price": parse_money, "StockQuantity": parse_int},
    "orders": {
        "OrderDate": parse_date, "Quantity": parse_int, "UnitPrice": parse_number,
        "TotalAmount": parse_number, "Status": normalize_text,
    },
}


def clean(bronze: DataFrame, entity: str, batch_id: str | None = None, now=None) -> DataFrame:
    """Parses, snake-cases, drops keyless rows and stamps batch id and run time."""
    df = _typed_bronze(select_batch(bronze, batch_id), entity, _PARSERS[entity])
    df = snake_case_columns(df)
    df = require_keys(df, *REQUIRED_KEYS[entity])
    return stamp_batch(df, batch_id, now)


def silver_customers(bronze: DataFrame, batch_id: str | None = None, now=None) -> DataFrame:
    """Signup and last-login dates parsed; email is not normalised yet."""
    return clean(bronze, "customers", batch_id, now)


def silver_products(bronze: DataFrame, batch_id: str | None = None, now=None) -> DataFrame:
    """Price read after removing rupee signs and commas; stock read as an integer."""
    return clean(bronze, "products", batch_id, now)


def silver_orders(bronze: DataFrame, batch_id: str | None = None, now=None) -> DataFrame:
    """Order date, quantity and money parsed; status trimmed and lower-cased."""
    return clean(bronze, "orders", batch_id, now)


SILVER_MODELS = {"customers": silver_customers, "products": silver_products, "orders": silver_orders}


# Reasons a delivered row is set aside, in report order:
# (reason, column, parser); a NULL parser means the column is a required key.
QUARANTINE_RULES = {
    "customers": [
        ("missing_customer_id", "CustomerID", None),
        ("bad_signup_date", "SignupDate", parse_date),
        ("bad_last_login_date", "LastLoginDate", parse_date),
    ],
    "products": [
        ("missing_product_id", "ProductID", None),
        ("bad_price", "Price", parse_money),
        ("bad_stock_quantity", "StockQuantity", parse_int),
    ],
    "orders": [
        ("missing_order_id", "OrderID", None),
        ("missing_customer_id", "CustomerID", None),
        ("bad_order_date", "OrderDate", parse_date),
        ("bad_quantity", "Quantity", parse_int),
        ("bad_unit_price", "UnitPrice", parse_number),
        ("bad_total_amount", "TotalAmount", parse_number),
    ],
}


def _problem(col: str, parser):
    """A missing required key, or text that is present but does not parse."""
    c = F.col(col)
    if parser is None:
        return c.isNull()
    return c.isNotNull() & parser(c).isNull()


def with_reasons(bronze: DataFrame, entity: str) -> DataFrame:
    """Adds ``reasons``: the problems of each row, in rule order, possibly empty."""
    rules = QUARANTINE_RULES[entity]
    reasons = F.array_compact(F.array(*[F.when(_problem(c, p), F.lit(name)) for name, c, p in rules]))
    return bronze.withColumn("reasons", reasons)


def quarantine(bronze: DataFrame, entity: str) -> DataFrame:
    """Delivered rows with at least one problem, original text unchanged, repeats kept."""
    cols = ["batch_id"] if "batch_id" in bronze.columns else []
    rows = with_reasons(bronze, entity)
    return rows.where(F.size("reasons") > 0).select(*cols, *BRONZE_COLUMNS[entity], "reasons")
