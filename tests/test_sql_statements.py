"""Every query that SQL can state, compared with its DuckDB statement."""

import pytest

from starloom import jobs
from starloom.plans import audits_sql, customers_sql, marts_sql, reports_sql, silver_sql, versions_sql
from starloom.sources import listing_sql
from tests.compare import assert_same_rows

CASES = {
    "daily_revenue": (jobs.daily_revenue, reports_sql.DAILY_REVENUE_SQL),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category,
                                    reports_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "revenue_by_payment_method": (jobs.revenue_by_payment_method,
                                  reports_sql.REVENUE_BY_PAYMENT_METHOD_SQL),
    "revenue_by_shipping_city": (jobs.revenue_by_shipping_city,
                                 reports_sql.REVENUE_BY_SHIPPING_CITY_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue,
                                 reports_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "top_products_by_quantity": (jobs.top_products_by_quantity,
                                 reports_sql.TOP_PRODUCTS_BY_QUANTITY_SQL),
    "status_mix_by_month": (jobs.status_mix_by_month, reports_sql.STATUS_MIX_BY_MONTH_SQL),
    "customer_order_summary": (jobs.customer_order_summary, reports_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, reports_sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    "customer_cohorts": (jobs.customer_cohorts, reports_sql.CUSTOMER_COHORTS_SQL),
    "quarantine_orders": (jobs.quarantine_orders, silver_sql.QUARANTINE_ORDERS_SQL),
    "quarantine_customers": (jobs.quarantine_customers, silver_sql.QUARANTINE_CUSTOMERS_SQL),
    "quarantine_products": (jobs.quarantine_products, silver_sql.QUARANTINE_PRODUCTS_SQL),
    "batch_reconciliation": (jobs.batch_reconciliation, audits_sql.BATCH_RECONCILIATION_SQL),
    "null_key_report": (jobs.null_key_report, audits_sql.NULL_KEY_REPORT_SQL),
    "duplicate_rows": (jobs.duplicate_rows, audits_sql.DUPLICATE_ROWS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, audits_sql.DUPLICATE_KEYS_SQL),
    "status_spellings": (jobs.status_spellings, audits_sql.STATUS_SPELLINGS_SQL),
    "unparsed_order_dates": (jobs.unparsed_order_dates, audits_sql.UNPARSED_ORDER_DATES_SQL),
    "unparsed_prices": (jobs.unparsed_prices, audits_sql.UNPARSED_PRICES_SQL),
    "strict_scan_orders": (jobs.strict_scan_orders, audits_sql.STRICT_SCAN_ORDERS_SQL),
    "total_mismatches": (jobs.total_mismatches, audits_sql.TOTAL_MISMATCHES_SQL),
    "orphan_orders": (jobs.orphan_orders, audits_sql.ORPHAN_ORDERS_SQL),
    "late_orders": (jobs.late_orders, audits_sql.LATE_ORDERS_SQL),
    "order_status_transitions": (jobs.order_status_transitions,
                                 audits_sql.ORDER_STATUS_TRANSITIONS_SQL),
    "customer_attribute_changes": (jobs.customer_attribute_changes,
                                   audits_sql.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    "product_price_changes": (jobs.product_price_changes, audits_sql.PRODUCT_PRICE_CHANGES_SQL),
    "conflicting_customer_rows": (jobs.conflicting_customer_rows,
                                  audits_sql.CONFLICTING_CUSTOMER_ROWS_SQL),
    "shared_emails": (jobs.shared_emails, audits_sql.SHARED_EMAILS_SQL),
    "login_before_signup": (jobs.login_before_signup, audits_sql.LOGIN_BEFORE_SIGNUP_SQL),
    "quality_report": (jobs.quality_report, marts_sql.QUALITY_REPORT_SQL),
    "batch_quality_trend": (jobs.batch_quality_trend, marts_sql.BATCH_QUALITY_TREND_SQL),
    "run_batch": (jobs.run_batch, marts_sql.QUALITY_REPORT_SQL),
    "replay_batch": (jobs.replay_batch, marts_sql.REPLAY_BATCH_SQL),
    "land_batch": (jobs.land_batch, marts_sql.LAND_BATCH_SQL),
    "raw_row_counts": (jobs.raw_row_counts, marts_sql.RAW_ROW_COUNTS_SQL),
    "batch_files": (jobs.batch_files, listing_sql.BATCH_FILES_SQL),
    "batch_manifest": (jobs.batch_manifest, listing_sql.BATCH_MANIFEST_SQL),
    "latest_batch": (jobs.latest_batch, listing_sql.LATEST_BATCH_SQL),
    "dim_customers_history": (jobs.dim_customers_history, versions_sql.DIM_CUSTOMERS_HISTORY_SQL),
    "dim_products_history": (jobs.dim_products_history, versions_sql.DIM_PRODUCTS_HISTORY_SQL),
    "fact_orders_point_in_time": (jobs.fact_orders_point_in_time, versions_sql.FACT_ORDERS_POINT_IN_TIME_SQL),
    "monthly_revenue_restated": (jobs.monthly_revenue_restated, customers_sql.MONTHLY_REVENUE_RESTATED_SQL),
    "linked_customers": (jobs.linked_customers, customers_sql.LINKED_CUSTOMERS_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers_sql.CUSTOMER_RFM_SCORES_SQL),
    "cross_sell_products": (jobs.cross_sell_products, customers_sql.CROSS_SELL_PRODUCTS_SQL),
    "strict_ingest": (jobs.strict_ingest, audits_sql.STRICT_INGEST_SQL),
    "landing_delays": (jobs.landing_delays, listing_sql.LANDING_DELAYS_SQL),
    "category_spellings": (jobs.category_spellings, audits_sql.CATEGORY_SPELLINGS_SQL),
    "payment_method_spellings": (jobs.payment_method_spellings, audits_sql.PAYMENT_METHOD_SPELLINGS_SQL),
}

# Jobs that write to storage are slower; they are checked on the odd tables only.
WRITERS = {"run_batch", "replay_batch", "land_batch", "raw_row_counts"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    if name in WRITERS:
        pytest.skip("checked on the odd tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
