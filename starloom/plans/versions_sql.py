"""DuckDB statements of the dimension histories and the order fact linked to them."""

from starloom.plans.silver_sql import SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, WITH_HISTORY


def _history(name: str, source: str, key: str, columns: dict[str, str]) -> str:
    """Common table expressions of every version of a key; columns: name to tidied value."""
    tidy = ", ".join(f"{v} AS {c}" for c, v in columns.items())
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    changed = " OR ".join(f"lower({c}::VARCHAR) IS DISTINCT FROM lower(lag({c}) OVER w::VARCHAR)" for c in columns)
    return f"""{name}_tidy AS (SELECT {key}, batch_id, {tidy} FROM {source}),
{name}_picked AS (SELECT * FROM {name}_tidy
  QUALIFY row_number() OVER (PARTITION BY {key}, batch_id ORDER BY {order}) = 1),
{name}_starts AS (SELECT * FROM {name}_picked WINDOW w AS (PARTITION BY {key} ORDER BY batch_id)
  QUALIFY row_number() OVER w = 1 OR {changed}),
{name} AS (SELECT md5({key}) AS {key.replace("_id", "_key")}, {key}, (row_number() OVER w)::INTEGER AS version,
  {", ".join(columns)}, batch_id AS valid_from, lead(batch_id) OVER w AS valid_to
  FROM {name}_starts WINDOW w AS (PARTITION BY {key} ORDER BY batch_id))"""


_CUSTOMERS = _history("customers_history", "silver_customers", "customer_id", {
    "first_name": "trim(first_name, ' ')", "last_name": "trim(last_name, ' ')", "email": "lower(trim(email, ' '))",
    "phone_number": "trim(phone_number, ' ')", "city": "trim(city, ' ')", "signup_date": "signup_date"})
_PRODUCTS = _history("products_history", "silver_products", "product_id", {
    "product_name": "trim(product_name, ' ')", "category": "trim(category, ' ')", "price": "price",
    "supplier": "trim(supplier, ' ')"})

DIM_CUSTOMERS_HISTORY_SQL = f"WITH {SILVER_CUSTOMERS_CTE},\n{_CUSTOMERS}\nSELECT * FROM customers_history"

DIM_PRODUCTS_HISTORY_SQL = f"WITH {SILVER_PRODUCTS_CTE},\n{_PRODUCTS}\nSELECT * FROM products_history"

FACT_ORDERS_POINT_IN_TIME_SQL = f"""{WITH_HISTORY}, {SILVER_CUSTOMERS_CTE}, {SILVER_PRODUCTS_CTE},
{_CUSTOMERS},
{_PRODUCTS},
firsts AS (SELECT order_id, min(batch_id) AS first_batch_id FROM silver_orders GROUP BY order_id)
SELECT md5(h.order_id) AS order_key, h.order_id, c.customer_key, c.version AS customer_version, p.product_key,
       p.version AS product_version, h.order_date, h.quantity, h.unit_price, h.total_amount, h.status,
       h.payment_method, h.shipping_city, f.first_batch_id, h.batch_id
FROM order_history h JOIN firsts f ON h.order_id = f.order_id
LEFT JOIN customers_history c ON h.customer_id = c.customer_id AND c.valid_from <= f.first_batch_id
  AND (c.valid_to IS NULL OR c.valid_to > f.first_batch_id)
LEFT JOIN products_history p ON h.product_id = p.product_id AND p.valid_from <= f.first_batch_id
  AND (p.valid_to IS NULL OR p.valid_to > f.first_batch_id)"""
