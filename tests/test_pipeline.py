"""The Bronze-to-Gold run: batch choice, completeness, re-runs and replays."""

import uuid

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.pipeline import Layout, batch_ids, read_raw, read_silver
from starloom.plans.pipeline import run_pipeline as run_batch
from starloom.plans.silver import clean
from starloom.sources.tables import read_all_bronze, read_listing

NOW = "2024-06-02 09:30:00"


def _gold(spark, layout, name):
    cols = [c for c in spark.table(layout.gold_table(name)).columns
            if c not in ("created_at", "updated_at", "processed_at")]
    return sorted(map(tuple, spark.table(layout.gold_table(name)).select(*cols).collect()), key=repr)


def test_rerun_gives_same_tables_and_keeps_other_batches(spark, odd, tmp_path):
    layout = Layout(str(tmp_path / "root"), raw_ns=f"raw_{uuid.uuid4().hex[:8]}",
                    marts_ns=f"marts_{uuid.uuid4().hex[:8]}")
    bronze, listing = read_all_bronze(spark, odd), read_listing(spark, odd)
    first = run_batch(spark, bronze, listing, layout, "2024-06-15_06-30", NOW).collect()
    run_batch(spark, bronze, listing, layout, None, NOW)
    other = sorted(map(tuple, read_silver(spark, layout, "orders", "2024-06-15_06-30").collect()), key=repr)
    raw_other = read_raw(spark, layout, "orders").where(F.col("batch_id") == "2024-06-15_06-30").count()
    gold1 = {n: _gold(spark, layout, n) for n in ("dim_customers", "dim_products", "fact_orders")}
    report1 = run_batch(spark, bronze, listing, layout, None, "2024-07-01 00:00:00").collect()
    gold2 = {n: _gold(spark, layout, n) for n in ("dim_customers", "dim_products", "fact_orders")}
    assert gold1 == gold2
    assert sorted(map(tuple, read_silver(spark, layout, "orders", "2024-06-15_06-30").collect()), key=repr) == other
    assert read_raw(spark, layout, "orders").where(F.col("batch_id") == "2024-06-15_06-30").count() == raw_other
    assert len(report1) == 16 and len(first) == 16
    latest = sorted(batch_ids(read_raw(spark, layout, "orders")))
    assert latest == ["2024-06-15_06-30", "2025-01-02_07-15"]


def test_strict_run_refuses_malformed_orders(spark, odd, tmp_path):
    from starloom.plans.audits import MalformedBatchError
    layout = Layout(str(tmp_path / "root"), raw_ns=f"raw_{uuid.uuid4().hex[:8]}")
    with pytest.raises(MalformedBatchError):
        run_batch(spark, read_all_bronze(spark, odd), read_listing(spark, odd), layout, None, NOW,
                  strict=True)


def test_landed_batches_share_one_store(spark, odd, tmp_path):
    """Only complete batches are in the store; running everything again on it changes no count."""
    bronze = read_all_bronze(spark, odd)
    given = {e: {r["batch_id"]: r["count"] for r in clean(df, e, None, None).groupBy("batch_id").count().collect()}
             for e, df in bronze.items()}
    batches = [{r[0] for r in df.select("batch_id").distinct().collect()} for df in bronze.values()]
    complete = sorted(set.intersection(*batches))
    assert len(complete) < len(set.union(*batches))
    for _ in range(2):
        rows = {tuple(r)[:3]: r["n_rows"] for r in jobs.run_landed_batches(spark, odd, str(tmp_path)).collect()}
        assert {k: n for k, n in rows.items() if k[0] != "gold"} == {
            (layer, e, b): given[e][b] for layer in ("silver", "raw") for e in bronze for b in complete if b in given[e]}
        assert {k[1:] for k in rows if k[0] == "gold"} == {(e, "2024-06-15_06-30") for e in bronze}
    reports = spark.read.parquet(f"{tmp_path}/runs").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in reports} == {b: 16 * (4 if b == "2024-06-15_06-30" else 2) for b in complete}
