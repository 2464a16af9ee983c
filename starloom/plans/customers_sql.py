"""DuckDB statements of the customer reports and of the restated months."""

from starloom.plans.silver_sql import SILVER_ORDERS_CTE, WITH_ALL, WITH_HISTORY

CUSTOMER_RFM_SCORES_SQL = f"""{WITH_HISTORY},
totals AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS n_orders,
                  coalesce(round(sum(total_amount), 2), 0) AS total_amount
           FROM order_history GROUP BY customer_id)
SELECT customer_id, last_order_date, n_orders, total_amount,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM totals"""

CROSS_SELL_PRODUCTS_SQL = f"""{WITH_HISTORY},
bought AS (SELECT DISTINCT customer_id, product_id FROM order_history
           WHERE product_id IS NOT NULL AND upper(trim(customer_id, ' ')) <> 'CUST_0001'),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY n_customers DESC, other_product_id))::INTEGER AS rank,
       other_product_id, n_customers
FROM pairs QUALIFY rank <= 5"""

# Follows links from account to account until nothing new is reached.
LINKED_CUSTOMERS_SQL = WITH_ALL.replace("WITH", "WITH RECURSIVE", 1) + """,
shared AS (SELECT customer_id, 'e' || lower(trim(email, ' ')) AS s FROM customer_current WHERE trim(email, ' ') <> ''
           UNION SELECT customer_id, 'p' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) FROM customer_current
           WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 10),
reached AS (SELECT DISTINCT customer_id, customer_id AS other FROM shared
            UNION SELECT r.customer_id, b.customer_id FROM reached r JOIN shared a ON r.other = a.customer_id
            JOIN shared b ON a.s = b.s)
SELECT customer_id, min(other) AS group_id, count(*) AS n_customers FROM reached GROUP BY customer_id HAVING count(*) > 1"""

# Builds the whole history anew for every batch.
MONTHLY_REVENUE_RESTATED_SQL = f"""WITH {SILVER_ORDERS_CTE},
states AS (SELECT b.batch_id AS state, o.* FROM (SELECT DISTINCT batch_id FROM silver_orders) b
           JOIN silver_orders o ON o.batch_id <= b.batch_id
           QUALIFY row_number() OVER (PARTITION BY b.batch_id, order_id ORDER BY o.batch_id DESC, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             total_amount DESC NULLS LAST) = 1)
SELECT state AS batch_id, date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
       count(*) FILTER (batch_id = state) AS n_from_batch, sum(total_amount) AS total_amount
FROM states WHERE order_date IS NOT NULL GROUP BY 1, 2"""
