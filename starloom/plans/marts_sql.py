"""DuckDB statements of the star schema checks and load counts, used in tests."""

from starloom.plans.silver_sql import (
    SILVER_CUSTOMERS_CTE,
    SILVER_ORDERS_CTE,
    SILVER_PRODUCTS_CTE,
    sql_norm,
)
from starloom.sources.listing_sql import BATCH_MANIFEST_SQL


def quality_report_sql(batch: str | None = None) -> str:
    """The 16 checks on the star schema built from one batch (default: the latest)."""
    pick = f"'{batch}'" if batch else "(SELECT max(batch_id) FROM bronze_orders)"
    return f"""WITH {SILVER_ORDERS_CTE},
{SILVER_CUSTOMERS_CTE},
{SILVER_PRODUCTS_CTE},
b AS (SELECT {pick} AS batch_id),
dc AS (SELECT md5(customer_id) AS customer_key, customer_id, {sql_norm('email')} AS email
       FROM silver_customers WHERE batch_id = (SELECT batch_id FROM b)),
dp AS (SELECT md5(product_id) AS product_key, product_id
       FROM silver_products WHERE batch_id = (SELECT batch_id FROM b)),
f AS (SELECT md5(o.order_id) AS order_key, c.customer_key, p.product_key, o.total_amount
      FROM (SELECT * FROM silver_orders WHERE batch_id = (SELECT batch_id FROM b)) o
      LEFT JOIN dc c ON o.customer_id = c.customer_id
      LEFT JOIN dp p ON o.product_id = p.product_id),
checks AS (
  SELECT 'dim_customers' AS model, 'customer_key' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT customer_key FROM dc WHERE customer_key IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_customers', 'customer_key', 'not_null', (SELECT count(*) FROM dc WHERE customer_key IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM dc
          WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', (SELECT count(*) FROM dc WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'email', 'not_null', (SELECT count(*) FROM dc WHERE email IS NULL)
  UNION ALL SELECT 'dim_products', 'product_key', 'unique', (SELECT count(*) FROM (SELECT product_key FROM dp
          WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_key', 'not_null', (SELECT count(*) FROM dp WHERE product_key IS NULL)
  UNION ALL SELECT 'dim_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM dp
          WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT count(*) FROM dp WHERE product_id IS NULL)
  UNION ALL SELECT 'fact_orders', 'order_key', 'unique', (SELECT count(*) FROM (SELECT order_key FROM f
          WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_orders', 'order_key', 'not_null', (SELECT count(*) FROM f WHERE order_key IS NULL)
  UNION ALL SELECT 'fact_orders', 'customer_key', 'not_null', (SELECT count(*) FROM f WHERE customer_key IS NULL)
  UNION ALL SELECT 'fact_orders', 'customer_key', 'relationships', (SELECT count(*) FROM f
          WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dc))
  UNION ALL SELECT 'fact_orders', 'product_key', 'not_null', (SELECT count(*) FROM f WHERE product_key IS NULL)
  UNION ALL SELECT 'fact_orders', 'product_key', 'relationships', (SELECT count(*) FROM f
          WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dp))
  UNION ALL SELECT 'fact_orders', 'total_amount', 'not_null', (SELECT count(*) FROM f WHERE total_amount IS NULL))
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks"""


QUALITY_REPORT_SQL = quality_report_sql()
REPLAY_BATCH_SQL = quality_report_sql("2024-06-15_06-30")

LAND_BATCH_SQL = """
SELECT 'customers' AS entity, batch_id, count(*) AS n_rows FROM bronze_customers GROUP BY batch_id
UNION ALL SELECT 'products', batch_id, count(*) FROM bronze_products GROUP BY batch_id
UNION ALL SELECT 'orders', batch_id, count(*) FROM bronze_orders GROUP BY batch_id"""

RAW_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM bronze_customers WHERE CustomerID IS NOT NULL
UNION ALL SELECT 'products', count(*) FROM bronze_products WHERE ProductID IS NOT NULL
UNION ALL SELECT 'orders', count(*) FROM bronze_orders WHERE OrderID IS NOT NULL AND CustomerID IS NOT NULL"""


def _trend_sql() -> str:
    checks = [
        ("dim_customers", "customer_key", "unique"), ("dim_customers", "customer_key", "not_null"),
        ("dim_customers", "customer_id", "unique"), ("dim_customers", "customer_id", "not_null"),
        ("dim_customers", "email", "not_null"), ("dim_products", "product_key", "unique"),
        ("dim_products", "product_key", "not_null"), ("dim_products", "product_id", "unique"),
        ("dim_products", "product_id", "not_null"), ("fact_orders", "order_key", "unique"),
        ("fact_orders", "order_key", "not_null"), ("fact_orders", "customer_key", "not_null"),
        ("fact_orders", "customer_key", "relationships"), ("fact_orders", "product_key", "not_null"),
        ("fact_orders", "product_key", "relationships"), ("fact_orders", "total_amount", "not_null"),
    ]
    tables = {"dim_customers": "dc", "dim_products": "dp", "fact_orders": "f"}
    parts = []
    for model, col, check in checks:
        t = tables[model]
        label = f"'{model}' AS model, '{col}' AS column_name, '{check}' AS check_name"
        if check == "not_null":
            parts.append(f"SELECT batch_id, {label}, count(*) FILTER (WHERE {col} IS NULL) AS failures "
                         f"FROM {t} GROUP BY batch_id")
        elif check == "unique":
            parts.append(f"SELECT batch_id, {label}, count(*) AS failures FROM (SELECT batch_id, {col} "
                         f"FROM {t} WHERE {col} IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY batch_id")
        else:
            parent = "dc" if col == "customer_key" else "dp"
            parts.append(f"SELECT batch_id, {label}, count(*) AS failures FROM f WHERE {col} IS NOT NULL "
                         f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.batch_id = f.batch_id "
                         f"AND p.{col} = f.{col}) GROUP BY batch_id")
    grid = ", ".join(f"('{m}', '{c}', '{k}')" for m, c, k in checks)
    union = "\n  UNION ALL ".join(parts)
    return f"""WITH {SILVER_ORDERS_CTE},
{SILVER_CUSTOMERS_CTE},
{SILVER_PRODUCTS_CTE},
complete AS (SELECT DISTINCT batch_id FROM ({BATCH_MANIFEST_SQL}) WHERE complete),
dc AS (SELECT batch_id, md5(customer_id) AS customer_key, customer_id, {sql_norm('email')} AS email
       FROM silver_customers),
dp AS (SELECT batch_id, md5(product_id) AS product_key, product_id FROM silver_products),
f AS (SELECT o.batch_id, md5(o.order_id) AS order_key, c.customer_key, p.product_key, o.total_amount
      FROM silver_orders o
      LEFT JOIN dc c ON o.batch_id = c.batch_id AND o.customer_id = c.customer_id
      LEFT JOIN dp p ON o.batch_id = p.batch_id AND o.product_id = p.product_id),
found AS (
  {union}),
grid AS (SELECT b.batch_id, k.model, k.column_name, k.check_name
         FROM complete b, (VALUES {grid}) k(model, column_name, check_name))
SELECT g.batch_id, g.model, g.column_name, g.check_name,
       coalesce(found.failures, 0)::BIGINT AS failures, coalesce(found.failures, 0) = 0 AS passed
FROM grid g LEFT JOIN found USING (batch_id, model, column_name, check_name)"""


BATCH_QUALITY_TREND_SQL = _trend_sql()
