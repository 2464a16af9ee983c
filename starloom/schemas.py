"""Declared schemas of every layer.

Bronze is exactly what a delivery carries: every field is text.  Silver and
the later layers are typed.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = ("customers", "products", "orders")

S = T.StringType()


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


# Bronze: the delivered CSV header, in file order.
BRONZE_COLUMNS = {
    "customers": (
        "CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "City",
        "SignupDate", "LastLoginDate",
    ),
    "products": (
        "ProductID", "ProductName", "Category", "Price", "StockQuantity", "Supplier",
    ),
    "orders": (
        "OrderID", "CustomerID", "ProductID", "OrderDate", "Quantity", "UnitPrice",
        "TotalAmount", "Status", "PaymentMethod", "ShippingCity",
    ),
}

BRONZE_SCHEMAS = {e: _text(*cols) for e, cols in BRONZE_COLUMNS.items()}

# Bronze rows as stored with the id of the delivering batch.
BRONZE_BATCH_SCHEMAS = {
    e: T.StructType(list(s.fields) + [T.StructField("batch_id", S, True)])
    for e, s in BRONZE_SCHEMAS.items()
}

# The typed form a strict scan enforces on orders: integer quantity, numeric money.
ORDERS_TYPED_SCHEMA = T.StructType([
    T.StructField("OrderID", S), T.StructField("CustomerID", S),
    T.StructField("ProductID", S), T.StructField("OrderDate", S),
    T.StructField("Quantity", T.IntegerType()), T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("TotalAmount", T.DoubleType()), T.StructField("Status", S),
    T.StructField("PaymentMethod", S), T.StructField("ShippingCity", S),
])

# Natural keys a row needs to survive cleaning, per entity.
REQUIRED_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id", "customer_id"),
}

# Natural key of each entity after snake-casing.
NATURAL_KEY = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}


def _typed(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_SILVER_BODY = {
    "customers": [
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("phone_number", S), ("city", S), ("signup_date", T.DateType()),
        ("last_login_date", T.DateType()),
    ],
    "products": [
        ("product_id", S), ("product_name", S), ("category", S), ("price", T.DoubleType()),
        ("stock_quantity", T.IntegerType()), ("supplier", S),
    ],
    "orders": [
        ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", T.DateType()),
        ("quantity", T.IntegerType()), ("unit_price", T.DoubleType()),
        ("total_amount", T.DoubleType()), ("status", S), ("payment_method", S),
        ("shipping_city", S),
    ],
}

SILVER_SCHEMAS = {
    e: _typed(body + [("batch_id", S), ("processed_at", T.TimestampType())])
    for e, body in _SILVER_BODY.items()
}

# Raw keeps the run timestamp without a time zone, like the warehouse it mirrors.
RAW_SCHEMAS = {
    e: _typed(body + [("batch_id", S), ("processed_at", T.TimestampNTZType())])
    for e, body in _SILVER_BODY.items()
}

SILVER_COLUMNS = {e: tuple(s.fieldNames()) for e, s in SILVER_SCHEMAS.items()}
