"""DuckDB statements of the business reports, used to test the Spark plans."""

from starloom.plans.silver_sql import WITH_ALL, WITH_HISTORY

DAILY_REVENUE_SQL = f"""{WITH_HISTORY}
SELECT order_date, count(*) AS n_orders, sum(total_amount) AS total_amount
FROM order_history WHERE order_date IS NOT NULL GROUP BY order_date"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""{WITH_ALL}
SELECT date_trunc('month', h.order_date)::DATE AS month, p.category, count(*) AS n_orders,
       sum(h.quantity)::BIGINT AS units, sum(h.total_amount) AS total_amount
FROM order_history h LEFT JOIN product_current p ON h.product_id = p.product_id
WHERE h.order_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""{WITH_HISTORY}
SELECT payment_method, n_orders, total_amount, total_amount / sum(total_amount) OVER () * 100 AS share_pct
FROM (SELECT payment_method, count(*) AS n_orders, sum(total_amount) AS total_amount
      FROM order_history GROUP BY payment_method)"""

REVENUE_BY_SHIPPING_CITY_SQL = f"""{WITH_HISTORY}
SELECT shipping_city, count(*) AS n_orders, sum(total_amount) AS total_amount
FROM order_history GROUP BY shipping_city"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{WITH_HISTORY}
SELECT row_number() OVER (ORDER BY total_amount DESC, customer_id)::INTEGER AS rank, customer_id,
       n_orders, total_amount
FROM (SELECT customer_id, count(*) AS n_orders, coalesce(sum(total_amount), 0) AS total_amount
      FROM order_history GROUP BY customer_id)
ORDER BY total_amount DESC, customer_id LIMIT 10"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""{WITH_ALL}
SELECT row_number() OVER (ORDER BY t.units DESC, t.product_id)::INTEGER AS rank, t.product_id,
       trim(p.product_name, ' ') AS product_name, t.n_orders, t.units
FROM (SELECT product_id, count(*) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS units
      FROM order_history WHERE product_id IS NOT NULL GROUP BY product_id
      ORDER BY units DESC, product_id LIMIT 10) t
LEFT JOIN product_current p ON t.product_id = p.product_id"""

STATUS_MIX_BY_MONTH_SQL = f"""{WITH_HISTORY}
SELECT date_trunc('month', order_date)::DATE AS month, status, count(*) AS n_orders,
       sum(total_amount) AS total_amount
FROM order_history WHERE order_date IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""{WITH_HISTORY}
SELECT customer_id, count(*) AS n_orders, sum(total_amount) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_history GROUP BY customer_id"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""{WITH_ALL}
SELECT date_trunc('month', signup_date)::DATE AS month, count(*) AS n_customers
FROM customer_current WHERE signup_date IS NOT NULL GROUP BY 1"""

CUSTOMER_COHORTS_SQL = f"""{WITH_HISTORY},
monthly AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
                   sum(total_amount) AS total_amount
            FROM order_history WHERE order_date IS NOT NULL GROUP BY ALL),
tagged AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly)
SELECT cohort_month, month AS order_month,
       (date_diff('month', cohort_month, month))::INTEGER AS months_since_first,
       count(*) AS n_customers, sum(n_orders)::BIGINT AS n_orders, sum(total_amount) AS total_amount
FROM tagged GROUP BY cohort_month, month"""
