"""Audits of deliveries and cleaned data: reconciliation, repeats, orphans, drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.batches import batch_date
from starloom.functions.keys import composite_key
from starloom.functions.parsing import normalize_text, parse_date, parse_int, parse_money, parse_number
from starloom.functions.synth import line_total
from starloom.operators.changes import consecutive_changes
from starloom.operators.joins import lookup_key
from starloom.schemas import BRONZE_COLUMNS, NATURAL_KEY

# Required keys of each delivered entity before snake-casing.
BRONZE_REQUIRED = {
    "customers": ("CustomerID",),
    "products": ("ProductID",),
    "orders": ("OrderID", "CustomerID"),
}

# Key columns whose NULLs are reported per batch.
NULL_KEY_COLUMNS = {
    "customers": ("CustomerID",),
    "products": ("ProductID",),
    "orders": ("OrderID", "CustomerID", "ProductID"),
}


def _union(parts):
    return reduce(DataFrame.unionByName, parts)


def batch_reconciliation(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows landed, kept by cleaning and dropped, per entity and batch."""
    parts = []
    for e, df in bronze.items():
        kept = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in BRONZE_REQUIRED[e]])
        parts.append(df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("bronze_rows"), F.count_if(kept).alias("silver_rows"))
            .select(F.lit(e).alias("entity"), "batch_id", "bronze_rows", "silver_rows",
                    (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows")))
    return _union(parts)


def null_key_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """NULL required keys per entity, batch and column, zeros included."""
    parts = []
    for e, df in bronze.items():
        cols = NULL_KEY_COLUMNS[e]
        counts = df.groupBy("batch_id").agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select("batch_id", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols
        ])).alias("s"))
        parts.append(stacked.select(F.lit(e).alias("entity"), "batch_id",
                                    "s.column_name", "s.null_rows"))
    return _union(parts)


def duplicate_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per entity and batch (NULL equal to NULL).

    Two aggregations: first per distinct row content, then per batch, both with
    map-side combining, so no group is collected into one task.
    """
    parts = []
    for e, df in bronze.items():
        cols = ["batch_id", *BRONZE_COLUMNS[e]]
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_row.groupBy("batch_id").agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(e).alias("entity"), "batch_id", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    return _union(parts)


def duplicate_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Natural keys found in more than one cleaned row of one batch."""
    parts = []
    for e, df in silver.items():
        k = NATURAL_KEY[e]
        parts.append(df.where(F.col(k).isNotNull()).groupBy("batch_id", k)
                     .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
                     .select(F.lit(e).alias("entity"), "batch_id",
                             F.col(k).alias("key_value"), "n_rows"))
    return _union(parts)


def spellings(df: DataFrame, column: str, raw_name: str, norm_name: str) -> DataFrame:
    """Each raw text of a column, compared exactly (NULL is one group), with the
    trimmed lower-case form it would merge into and its row count."""
    return (df.groupBy(F.col(column).alias(raw_name)).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(raw_name, normalize_text(raw_name).alias(norm_name), "n_rows"))


def status_spellings(orders: DataFrame) -> DataFrame:
    """Each raw status text with the normalised status and its rows."""
    return spellings(orders, "Status", "raw_status", "status")


def category_spellings(products: DataFrame) -> DataFrame:
    """Raw category texts with the normalised category they would merge into.

    Reports keep categories as delivered, so case and spacing split groups;
    this shows which spellings would merge and how many rows each holds.
    """
    return spellings(products, "Category", "raw_category", "category")


def payment_method_spellings(orders: DataFrame) -> DataFrame:
    """Raw payment method texts with the normalised method they would merge into."""
    return spellings(orders, "PaymentMethod", "raw_payment_method", "payment_method")


def unparsed_order_dates(orders: DataFrame) -> DataFrame:
    """Order-date texts that are present but read as no date, with their rows."""
    bad = F.col("OrderDate").isNotNull() & parse_date("OrderDate").isNull()
    return (orders.where(bad).groupBy(F.col("OrderDate").alias("order_date_text"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def unparsed_prices(products: DataFrame) -> DataFrame:
    """Price texts that are present but unreadable after removing rupee signs and commas."""
    bad = F.col("Price").isNotNull() & parse_money("Price").isNull()
    return (products.where(bad).groupBy(F.col("Price").alias("price_text"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def strict_scan_report(orders: DataFrame) -> DataFrame:
    """Per batch: rows, rows that a typed strict scan would reject, and a verdict."""
    def bad(c, parser):
        return F.col(c).isNotNull() & parser(F.col(c)).isNull()

    malformed = bad("Quantity", parse_int) | bad("UnitPrice", parse_number) | bad("TotalAmount", parse_number)
    return (orders.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(malformed).alias("n_malformed"))
            .withColumn("passed", F.col("n_malformed") == 0))


class MalformedBatchError(ValueError):
    pass


def require_well_formed(orders: DataFrame, batch_id: str | None = None) -> None:
    """Fails when any orders row (of one batch, if named) would be rejected by a strict scan."""
    rows = orders if batch_id is None else orders.where(F.col("batch_id") == batch_id)
    bad = [r for r in strict_scan_report(rows).collect() if not r["passed"]]
    if bad:
        detail = ", ".join(f"{r['batch_id']}: {r['n_malformed']} of {r['n_rows']}" for r in bad)
        raise MalformedBatchError(f"malformed orders rows: {detail}")


def total_mismatches(silver_orders: DataFrame) -> DataFrame:
    """Cleaned orders whose total is missing or differs from quantity x unit price.

    The expected total is computed in decimal arithmetic from the shortest text
    of the unit price, rounded half up to cents, so it matches the delivered
    decimal text exactly.
    """
    rows = silver_orders.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    rows = rows.withColumn("expected_total", line_total("quantity", "unit_price"))
    off = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - F.col("expected_total")) > 0.005)
    return rows.where(off).select("batch_id", "order_id", "quantity", "unit_price",
                                  "total_amount", "expected_total")


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned orders whose customer or product is absent from the same batch.

    Both checks are lookups of (batch_id, id) in the distinct ids of that
    batch, so a repeated dimension id never multiplies order rows, and a hot
    customer is split across tasks by ``lookup_key``.
    """
    c = (customers.select(composite_key("batch_id", "customer_id").alias("__ck")).distinct()
         .withColumn("__has_c", F.lit(True)))
    p = (products.select(composite_key("batch_id", "product_id").alias("__pk")).distinct()
         .withColumn("__has_p", F.lit(True)))
    o = orders.withColumns({"__ck": composite_key("batch_id", "customer_id"),
                            "__pk": composite_key("batch_id", "product_id")})
    j = lookup_key(lookup_key(o, c, "__ck", "__has_c"), p, "__pk", "__has_p")
    no_c = F.col("__has_c").isNull()
    no_p = F.col("product_id").isNotNull() & F.col("__has_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return (j.where(no_c | no_p)
            .select("batch_id", "order_id", "customer_id", "product_id", missing.alias("missing")))


def batch_sequence(df: DataFrame) -> DataFrame:
    """Each batch id with the one before it: one row per delivery."""
    ids = df.select("batch_id").where(F.col("batch_id").isNotNull()).distinct()
    return ids.withColumn("previous_batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")))


def late_orders(silver_orders: DataFrame) -> DataFrame:
    """Orders first delivered in a batch later than the one covering their date.

    Rows are first reduced to distinct (batch, order, date), which collapses
    copies on the map side; the first delivering batch of each order is then a
    window minimum over those few rows per order, so the orders are parsed once
    and never joined to themselves.
    """
    seq = batch_sequence(silver_orders)
    rows = silver_orders.select("batch_id", "order_id", "order_date").distinct()
    first = F.min("batch_id").over(Window.partitionBy("order_id"))
    rows = (rows.withColumn("__first", first)
            .where((F.col("batch_id") == F.col("__first")) & F.col("order_date").isNotNull()))
    rows = rows.join(seq, "batch_id").where(F.col("previous_batch_id").isNotNull())
    prev_date = batch_date("previous_batch_id")
    return (rows.where(F.col("order_date") < prev_date)
            .select("batch_id", "order_id", "order_date", "previous_batch_id",
                    F.datediff(prev_date, F.col("order_date")).cast("int").alias("days_late")))


def order_status_transitions(silver_orders: DataFrame) -> DataFrame:
    """Per order, consecutive delivering batches whose (greatest) status differs."""
    per_batch = (silver_orders.groupBy("order_id", "batch_id")
                 .agg(F.max("status").alias("status")))
    ch = consecutive_changes(per_batch, "order_id", "batch_id", "status")
    return ch.select("order_id", F.col("prev_order").alias("from_batch"),
                     F.col("batch_id").alias("to_batch"),
                     F.col("old_value").alias("from_status"), F.col("new_value").alias("to_status"))


def customer_attribute_changes(silver_customers: DataFrame) -> DataFrame:
    """Email and city changes (normalised) between a customer's consecutive snapshots."""
    per_batch = (silver_customers.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "batch_id")
                 .agg(F.max(normalize_text("email")).alias("email"),
                      F.max(normalize_text("city")).alias("city")))
    stacked = per_batch.select("customer_id", "batch_id", F.explode(F.array(
        F.struct(F.lit("email").alias("column_name"), F.col("email").alias("value")),
        F.struct(F.lit("city").alias("column_name"), F.col("city").alias("value")),
    )).alias("s")).select("customer_id", "batch_id", "s.column_name", "s.value")
    ch = consecutive_changes(stacked, "customer_id", "batch_id", "value", ("column_name",))
    return ch.select("customer_id", "batch_id", "column_name", "old_value", "new_value")


def product_price_changes(silver_products: DataFrame) -> DataFrame:
    """Per product, consecutive pricing batches whose (greatest) price differs."""
    per_batch = (silver_products.where(F.col("product_id").isNotNull())
                 .groupBy("product_id", "batch_id").agg(F.max("price").alias("price"))
                 .where(F.col("price").isNotNull()))
    ch = consecutive_changes(per_batch, "product_id", "batch_id", "price")
    return ch.select("product_id", "batch_id", F.col("old_value").alias("old_price"),
                     F.col("new_value").alias("new_price"),
                     (F.try_divide(F.col("new_value") - F.col("old_value"), F.col("old_value")) * 100)
                     .alias("change_pct"))


def conflicting_customer_rows(silver_customers: DataFrame) -> DataFrame:
    """Customers delivered more than once in a batch with differing values.

    Counts versions in two aggregations (per distinct content, then per id) so
    a customer repeated many times is never collected into one group.
    """
    cols = [c for c in silver_customers.columns if c != "processed_at"]
    versions = (silver_customers.where(F.col("customer_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("batch_id", "customer_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more current customers, with their ids.

    Pairs are de-duplicated first; the id list per email is the reported value
    itself, sorted ascending.
    """
    pairs = (customers.select(normalize_text("email").alias("email"), "customer_id")
             .where(F.col("email").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    return (pairs.groupBy("email")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("n_customers") >= 2))


def login_before_signup(customers: DataFrame) -> DataFrame:
    """Customers whose last login date is earlier than their signup date."""
    rows = customers.where(F.col("signup_date").isNotNull() & F.col("last_login_date").isNotNull()
                           & (F.col("last_login_date") < F.col("signup_date")))
    return rows.select("customer_id", "signup_date", "last_login_date",
                       F.datediff("signup_date", "last_login_date").cast("int").alias("days_early"))
