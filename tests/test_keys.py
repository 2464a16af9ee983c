"""Each report's key identifies one row, also on tables with repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs

KEYS = {
    "daily_revenue": ["order_date"],
    "monthly_revenue_by_category": ["month", "category"],
    "revenue_by_payment_method": ["payment_method"],
    "revenue_by_shipping_city": ["shipping_city"],
    "top_customers_by_revenue": ["rank"],
    "top_products_by_quantity": ["rank"],
    "status_mix_by_month": ["month", "status"],
    "customer_order_summary": ["customer_id"],
    "customer_cohorts": ["cohort_month", "order_month"],
    "new_customers_by_month": ["month"],
    "batch_reconciliation": ["entity", "batch_id"],
    "status_spellings": ["raw_status"],
    "category_spellings": ["raw_category"],
    "payment_method_spellings": ["raw_payment_method"],
    "unparsed_order_dates": ["order_date_text"],
    "unparsed_prices": ["price_text"],
    "null_key_report": ["entity", "batch_id", "column_name"],
    "duplicate_rows": ["entity", "batch_id"],
    "duplicate_keys": ["entity", "batch_id", "key_value"],
    "order_status_transitions": ["order_id", "to_batch"],
    "late_orders": ["batch_id", "order_id", "order_date"],
    "customer_attribute_changes": ["customer_id", "batch_id", "column_name"],
    "product_price_changes": ["product_id", "batch_id"],
    "conflicting_customer_rows": ["batch_id", "customer_id"],
    "shared_emails": ["email"],
    "login_before_signup": ["customer_id"],
    "batch_files": ["file_path"],
    "batch_manifest": ["batch_id", "entity"],
    "landing_delays": ["batch_id", "entity"],
    "latest_batch": ["batch_id"],
    "strict_scan_orders": ["batch_id"],
    "order_history": ["order_id"],
    "customer_current": ["customer_id"],
    "product_current": ["product_id"],
    "render_messy_dates": ["order_id"],
    "generate_customers": ["CustomerID"],
    "generate_products": ["ProductID"],
    "generate_orders": ["OrderID"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    dup = df.groupBy(*KEYS[name]).count().where(F.col("count") > 1)
    assert dup.count() == 0, dup.take(3)
