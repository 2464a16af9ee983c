"""DuckDB statements of the audits, used to test the Spark plans."""

from starloom.plans.silver_sql import (
    SILVER_CUSTOMERS_CTE,
    SILVER_ORDERS_CTE,
    SILVER_PRODUCTS_CTE,
    WITH_ALL,
    sql_date,
    sql_int,
    sql_money,
    sql_norm,
    sql_number,
)

_SILVER = f"WITH {SILVER_ORDERS_CTE},\n{SILVER_CUSTOMERS_CTE},\n{SILVER_PRODUCTS_CTE}"

BATCH_RECONCILIATION_SQL = """
SELECT 'customers' AS entity, batch_id, count(*) AS bronze_rows,
       count(*) FILTER (WHERE CustomerID IS NOT NULL) AS silver_rows,
       count(*) FILTER (WHERE CustomerID IS NULL) AS dropped_rows
FROM bronze_customers GROUP BY batch_id
UNION ALL
SELECT 'products', batch_id, count(*), count(*) FILTER (WHERE ProductID IS NOT NULL),
       count(*) FILTER (WHERE ProductID IS NULL)
FROM bronze_products GROUP BY batch_id
UNION ALL
SELECT 'orders', batch_id, count(*),
       count(*) FILTER (WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL),
       count(*) FILTER (WHERE OrderID IS NULL OR CustomerID IS NULL)
FROM bronze_orders GROUP BY batch_id"""

NULL_KEY_REPORT_SQL = """
SELECT 'customers' AS entity, batch_id, 'CustomerID' AS column_name,
       count(*) FILTER (WHERE CustomerID IS NULL) AS null_rows FROM bronze_customers GROUP BY batch_id
UNION ALL SELECT 'products', batch_id, 'ProductID', count(*) FILTER (WHERE ProductID IS NULL)
FROM bronze_products GROUP BY batch_id
UNION ALL SELECT 'orders', batch_id, 'OrderID', count(*) FILTER (WHERE OrderID IS NULL)
FROM bronze_orders GROUP BY batch_id
UNION ALL SELECT 'orders', batch_id, 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL)
FROM bronze_orders GROUP BY batch_id
UNION ALL SELECT 'orders', batch_id, 'ProductID', count(*) FILTER (WHERE ProductID IS NULL)
FROM bronze_orders GROUP BY batch_id"""


def _dup_rows(entity: str, table: str, cols: str) -> str:
    return (f"SELECT '{entity}' AS entity, batch_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct, "
            f"(sum(n) - count(*))::BIGINT AS n_repeated FROM (SELECT batch_id, {cols}, count(*) AS n "
            f"FROM {table} GROUP BY ALL) GROUP BY batch_id")


DUPLICATE_ROWS_SQL = " UNION ALL ".join([
    _dup_rows("customers", "bronze_customers",
              "CustomerID, FirstName, LastName, Email, PhoneNumber, City, SignupDate, LastLoginDate"),
    _dup_rows("products", "bronze_products",
              "ProductID, ProductName, Category, Price, StockQuantity, Supplier"),
    _dup_rows("orders", "bronze_orders",
              "OrderID, CustomerID, ProductID, OrderDate, Quantity, UnitPrice, TotalAmount, Status, "
              "PaymentMethod, ShippingCity"),
])

DUPLICATE_KEYS_SQL = f"""{_SILVER}
SELECT 'customers' AS entity, batch_id, customer_id AS key_value, count(*) AS n_rows
FROM silver_customers GROUP BY batch_id, customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', batch_id, product_id, count(*) FROM silver_products
GROUP BY batch_id, product_id HAVING count(*) > 1
UNION ALL SELECT 'orders', batch_id, order_id, count(*) FROM silver_orders
GROUP BY batch_id, order_id HAVING count(*) > 1"""

STATUS_SPELLINGS_SQL = f"""
SELECT Status AS raw_status, {sql_norm('Status')} AS status, count(*) AS n_rows
FROM bronze_orders GROUP BY Status"""

CATEGORY_SPELLINGS_SQL = f"""
SELECT Category AS raw_category, {sql_norm('Category')} AS category, count(*) AS n_rows
FROM bronze_products GROUP BY Category"""

PAYMENT_METHOD_SPELLINGS_SQL = f"""
SELECT PaymentMethod AS raw_payment_method, {sql_norm('PaymentMethod')} AS payment_method, count(*) AS n_rows
FROM bronze_orders GROUP BY PaymentMethod"""

UNPARSED_ORDER_DATES_SQL = f"""
SELECT OrderDate AS order_date_text, count(*) AS n_rows FROM bronze_orders
WHERE OrderDate IS NOT NULL AND {sql_date('OrderDate')} IS NULL GROUP BY OrderDate"""

UNPARSED_PRICES_SQL = f"""
SELECT Price AS price_text, count(*) AS n_rows FROM bronze_products
WHERE Price IS NOT NULL AND {sql_money('Price')} IS NULL GROUP BY Price"""


def _bad(col, parsed):
    return f"({col} IS NOT NULL AND {parsed} IS NULL)"


STRICT_SCAN_ORDERS_SQL = f"""
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE {_bad('Quantity', sql_int('Quantity'))}
       OR {_bad('UnitPrice', sql_number('UnitPrice'))} OR {_bad('TotalAmount', sql_number('TotalAmount'))})
       AS n_malformed
FROM bronze_orders GROUP BY batch_id"""
STRICT_SCAN_ORDERS_SQL = f"SELECT *, n_malformed = 0 AS passed FROM ({STRICT_SCAN_ORDERS_SQL})"

TOTAL_MISMATCHES_SQL = f"""WITH {SILVER_ORDERS_CTE}
SELECT batch_id, order_id, quantity, unit_price, total_amount, expected_total FROM (
  SELECT *, round(quantity::DECIMAL(10,0) * unit_price::VARCHAR::DECIMAL(28,10), 2)::DOUBLE AS expected_total
  FROM silver_orders WHERE quantity IS NOT NULL AND unit_price IS NOT NULL)
WHERE total_amount IS NULL OR abs(total_amount - expected_total) > 0.005"""

ORPHAN_ORDERS_SQL = f"""{_SILVER}
SELECT o.batch_id, o.order_id, o.customer_id, o.product_id,
       CASE WHEN c.x IS NULL AND o.product_id IS NOT NULL AND p.x IS NULL THEN 'both'
            WHEN c.x IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM silver_orders o
LEFT JOIN (SELECT DISTINCT batch_id, customer_id, 1 AS x FROM silver_customers) c
  ON o.batch_id = c.batch_id AND o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT batch_id, product_id, 1 AS x FROM silver_products) p
  ON o.batch_id = p.batch_id AND o.product_id = p.product_id
WHERE c.x IS NULL OR (o.product_id IS NOT NULL AND p.x IS NULL)"""

LATE_ORDERS_SQL = f"""WITH {SILVER_ORDERS_CTE},
seq AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
        FROM (SELECT DISTINCT batch_id FROM silver_orders)),
first_seen AS (SELECT order_id, min(batch_id) AS first_batch FROM silver_orders GROUP BY order_id)
SELECT DISTINCT o.batch_id, o.order_id, o.order_date, s.previous_batch_id,
       date_diff('day', o.order_date, strptime(left(s.previous_batch_id, 10), '%Y-%m-%d')::DATE)::INTEGER
       AS days_late
FROM silver_orders o JOIN first_seen f ON o.order_id = f.order_id AND o.batch_id = f.first_batch
JOIN seq s ON o.batch_id = s.batch_id
WHERE s.previous_batch_id IS NOT NULL AND o.order_date IS NOT NULL
  AND o.order_date < strptime(left(s.previous_batch_id, 10), '%Y-%m-%d')::DATE"""

ORDER_STATUS_TRANSITIONS_SQL = f"""WITH {SILVER_ORDERS_CTE},
per AS (SELECT order_id, batch_id, max(status) AS status FROM silver_orders GROUP BY order_id, batch_id),
w AS (SELECT order_id, batch_id, status,
             lag(batch_id) OVER (PARTITION BY order_id ORDER BY batch_id) AS from_batch,
             lag(status) OVER (PARTITION BY order_id ORDER BY batch_id) AS from_status FROM per)
SELECT order_id, from_batch, batch_id AS to_batch, from_status, status AS to_status
FROM w WHERE from_batch IS NOT NULL AND from_status IS DISTINCT FROM status"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = f"""WITH {SILVER_CUSTOMERS_CTE},
per AS (SELECT customer_id, batch_id, max({sql_norm('email')}) AS email, max({sql_norm('city')}) AS city
        FROM silver_customers GROUP BY customer_id, batch_id),
long AS (SELECT customer_id, batch_id, 'email' AS column_name, email AS value FROM per
         UNION ALL SELECT customer_id, batch_id, 'city', city FROM per),
w AS (SELECT *, lag(batch_id) OVER (PARTITION BY customer_id, column_name ORDER BY batch_id) AS prev_batch,
             lag(value) OVER (PARTITION BY customer_id, column_name ORDER BY batch_id) AS old_value FROM long)
SELECT customer_id, batch_id, column_name, old_value, value AS new_value
FROM w WHERE prev_batch IS NOT NULL AND old_value IS DISTINCT FROM value"""

PRODUCT_PRICE_CHANGES_SQL = f"""WITH {SILVER_PRODUCTS_CTE},
per AS (SELECT product_id, batch_id, max(price) AS price FROM silver_products
        GROUP BY product_id, batch_id HAVING max(price) IS NOT NULL),
w AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY batch_id) AS old_price,
             lag(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_batch FROM per)
SELECT product_id, batch_id, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (price - old_price) / old_price * 100 END AS change_pct
FROM w WHERE prev_batch IS NOT NULL AND old_price IS DISTINCT FROM price"""

CONFLICTING_CUSTOMER_ROWS_SQL = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT batch_id, customer_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM (
  SELECT batch_id, customer_id, first_name, last_name, email, phone_number, city, signup_date,
         last_login_date, count(*) AS n FROM silver_customers GROUP BY ALL)
GROUP BY batch_id, customer_id HAVING count(*) >= 2"""

SHARED_EMAILS_SQL = f"""{WITH_ALL}
SELECT email, count(*) AS n_customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM (SELECT DISTINCT {sql_norm('email')} AS email, customer_id FROM customer_current
      WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2"""

LOGIN_BEFORE_SIGNUP_SQL = f"""{WITH_ALL}
SELECT customer_id, signup_date, last_login_date,
       date_diff('day', last_login_date, signup_date)::INTEGER AS days_early
FROM customer_current WHERE last_login_date < signup_date"""


def _delivery(entity: str, key: str, numbers: dict[str, str]) -> str:
    corrupt = " OR ".join(f"({c} <> '' AND {v} IS NULL)" for c, v in numbers.items()) or "false"
    return f"""SELECT '{entity}' AS entity, batch_id, count(*) AS n_rows, count(*) FILTER ({corrupt}) AS n_corrupt,
  count(*) FILTER ({key}) AS n_clean FROM bronze_{entity} GROUP BY batch_id"""


STRICT_INGEST_SQL = f"""SELECT entity, batch_id, n_rows, n_corrupt, n_corrupt = 0 AS accepted,
  CASE WHEN n_corrupt = 0 THEN n_clean ELSE 0 END AS silver_rows
FROM ({_delivery("customers", "CustomerID IS NOT NULL", {})}
UNION ALL {_delivery("products", "ProductID IS NOT NULL", {"StockQuantity": sql_int("StockQuantity")})}
UNION ALL {_delivery("orders", "OrderID IS NOT NULL AND CustomerID IS NOT NULL",
                     {"Quantity": sql_int("Quantity"), "UnitPrice": sql_number("UnitPrice"), "TotalAmount": sql_number("TotalAmount")})})"""
