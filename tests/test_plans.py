"""Physical plans: no Python evaluation, no cartesian products, pruning and pushdown."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.pipeline import Layout, backfill_silver, read_silver
from starloom.sources.tables import read_bronze

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

LAZY_JOBS = [
    "daily_revenue", "monthly_revenue_by_category", "revenue_by_payment_method",
    "top_customers_by_revenue", "top_products_by_quantity", "customer_order_summary", "customer_cohorts",
    "batch_reconciliation", "null_key_report", "duplicate_rows", "duplicate_keys",
    "status_spellings", "total_mismatches", "orphan_orders", "late_orders",
    "order_status_transitions", "customer_attribute_changes", "product_price_changes",
    "conflicting_customer_rows", "shared_emails", "login_before_signup", "batch_manifest",
    "complete_orders", "generate_orders", "render_messy_dates", "strict_scan_orders",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, odd, name):
    plan = _plan(getattr(jobs, name)(spark, odd))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_single_batch_read_prunes_partitions(spark, odd, tmp_path):
    layout = Layout(str(tmp_path / "root"))
    backfill_silver(spark, read_bronze(spark, odd, "orders"), "orders", layout, "2024-06-02 09:30:00")
    df = read_silver(spark, layout, "orders", "2024-06-15_06-30")
    every = read_silver(spark, layout, "orders")
    assert {r[0] for r in df.select("batch_id").distinct().collect()} == {"2024-06-15_06-30"}
    assert df.count() == every.where(F.col("batch_id") == "2024-06-15_06-30").count()
    assert len({f.rsplit("/", 1)[0] for f in df.inputFiles()}) == 1 < len({f.rsplit("/", 1)[0] for f in every.inputFiles()})


def test_key_filters_reach_the_scan(spark, odd):
    plan = _plan(jobs.silver_all(spark, odd, "orders"))
    assert "PushedFilters: [IsNotNull(OrderID), IsNotNull(CustomerID)]" in plan


def test_report_reads_only_needed_columns(spark, odd):
    plan = _plan(jobs.status_spellings(spark, odd))
    assert "ReadSchema: struct<Status:string>" in plan


def test_fact_plan_prunes_and_broadcasts_small_dimensions(spark, sf001):
    fact = jobs.star_schema_latest(spark, sf001)["fact_orders"]
    fact.write.format("noop").mode("overwrite").save()
    plan = _plan(fact)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<CustomerID:string,batch_id:string>" in plan
    assert "ReadSchema: struct<ProductID:string,batch_id:string>" in plan
