"""DuckDB statements of the cleaning and merge rules, used to test the Spark plans.

Each constant is a common table expression over the delivered tables registered
as views under their names.  Run timestamps are left out: they cannot be stated.
"""

from __future__ import annotations


def sql_date(x: str) -> str:
    """The accepted date shapes, naming a real calendar date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({x}, '%m/%d/%Y')::DATE END)")


def sql_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def sql_number(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
            f"THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END)")


def sql_money(x: str) -> str:
    return sql_number(f"replace(replace({x}, '₹', ''), ',', '')")


def sql_norm(x: str) -> str:
    return f"lower(trim({x}, ' '))"


SILVER_ORDERS_CTE = f"""silver_orders AS (
  SELECT OrderID AS order_id, CustomerID AS customer_id, ProductID AS product_id,
         {sql_date('OrderDate')} AS order_date, {sql_int('Quantity')} AS quantity,
         {sql_number('UnitPrice')} AS unit_price, {sql_number('TotalAmount')} AS total_amount,
         {sql_norm('Status')} AS status, PaymentMethod AS payment_method,
         ShippingCity AS shipping_city, batch_id
  FROM bronze_orders WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL)"""

SILVER_CUSTOMERS_CTE = f"""silver_customers AS (
  SELECT CustomerID AS customer_id, FirstName AS first_name, LastName AS last_name,
         Email AS email, PhoneNumber AS phone_number, City AS city,
         {sql_date('SignupDate')} AS signup_date, {sql_date('LastLoginDate')} AS last_login_date,
         batch_id
  FROM bronze_customers WHERE CustomerID IS NOT NULL)"""

SILVER_PRODUCTS_CTE = f"""silver_products AS (
  SELECT ProductID AS product_id, ProductName AS product_name, Category AS category,
         {sql_money('Price')} AS price, {sql_int('StockQuantity')} AS stock_quantity,
         Supplier AS supplier, batch_id
  FROM bronze_products WHERE ProductID IS NOT NULL)"""


def _latest(name: str, source: str, key: str, cols: list[str]) -> str:
    order = ", ".join(["batch_id DESC"] + [f"{c} DESC NULLS LAST" for c in cols])
    return (f"{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {source} WHERE {key} IS NOT NULL) "
            f"WHERE rn = 1)")


ORDER_HISTORY_CTE = _latest("order_history", "silver_orders", "order_id", [
    "customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount",
    "status", "payment_method", "shipping_city"])
CUSTOMER_CURRENT_CTE = _latest("customer_current", "silver_customers", "customer_id", [
    "first_name", "last_name", "email", "phone_number", "city", "signup_date", "last_login_date"])
PRODUCT_CURRENT_CTE = _latest("product_current", "silver_products", "product_id", [
    "product_name", "category", "price", "stock_quantity", "supplier"])

# Common prefixes: WITH the cleaned rows of every batch and the merged tables.
WITH_HISTORY = f"WITH {SILVER_ORDERS_CTE},\n{ORDER_HISTORY_CTE}"
WITH_ALL = (f"WITH {SILVER_ORDERS_CTE},\n{SILVER_CUSTOMERS_CTE},\n{SILVER_PRODUCTS_CTE},\n"
            f"{ORDER_HISTORY_CTE},\n{CUSTOMER_CURRENT_CTE},\n{PRODUCT_CURRENT_CTE}")


def _quarantine(table: str, cols: list[str], rules: list[tuple[str, str]]) -> str:
    reasons = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in rules)
    return (f"SELECT batch_id, {', '.join(cols)}, list_filter([{reasons}], lambda x: x IS NOT NULL) "
            f"AS reasons FROM {table} WHERE len(list_filter([{reasons}], lambda x: x IS NOT NULL)) > 0")


def _bad(col: str, parsed: str) -> str:
    return f"({col} IS NOT NULL AND {parsed} IS NULL)"


QUARANTINE_ORDERS_SQL = _quarantine("bronze_orders", [
    "OrderID", "CustomerID", "ProductID", "OrderDate", "Quantity", "UnitPrice", "TotalAmount",
    "Status", "PaymentMethod", "ShippingCity"], [
    ("missing_order_id", "OrderID IS NULL"),
    ("missing_customer_id", "CustomerID IS NULL"),
    ("bad_order_date", _bad("OrderDate", sql_date("OrderDate"))),
    ("bad_quantity", _bad("Quantity", sql_int("Quantity"))),
    ("bad_unit_price", _bad("UnitPrice", sql_number("UnitPrice"))),
    ("bad_total_amount", _bad("TotalAmount", sql_number("TotalAmount"))),
])

QUARANTINE_CUSTOMERS_SQL = _quarantine("bronze_customers", [
    "CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "City", "SignupDate",
    "LastLoginDate"], [
    ("missing_customer_id", "CustomerID IS NULL"),
    ("bad_signup_date", _bad("SignupDate", sql_date("SignupDate"))),
    ("bad_last_login_date", _bad("LastLoginDate", sql_date("LastLoginDate"))),
])

QUARANTINE_PRODUCTS_SQL = _quarantine("bronze_products", [
    "ProductID", "ProductName", "Category", "Price", "StockQuantity", "Supplier"], [
    ("missing_product_id", "ProductID IS NULL"),
    ("bad_price", _bad("Price", sql_money("Price"))),
    ("bad_stock_quantity", _bad("StockQuantity", sql_int("StockQuantity"))),
])
