"""Current tables and histories against a brute-force pick in plain Python."""

import random

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.latest import upsert_latest
from starloom.plans.silver import clean
from starloom.sources.tables import read_bronze


def _brute_latest(rows, key, cols):
    """Greatest (batch_id, other columns in order) per key, NULL lowest."""
    def rank(r):
        return tuple((v is not None, v) for v in [r["batch_id"]] + [r[c] for c in cols])
    best = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return best


def _check(df, silver, key):
    cols = [c for c in silver.columns if c not in (key, "batch_id", "processed_at")]
    expected = _brute_latest(silver.collect(), key, cols)
    got = {r[key]: r for r in df.collect()}
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert [got[k][c] for c in cols + ["batch_id"]] == [r[c] for c in cols + ["batch_id"]], k


def test_order_history(spark, odd):
    silver = jobs.silver_all(spark, odd, "orders")
    _check(jobs.order_history(spark, odd), silver, "order_id")


def test_customer_current(spark, odd):
    silver = jobs.silver_all(spark, odd, "customers")
    _check(jobs.customer_current(spark, odd), silver, "customer_id")


def test_product_current(spark, odd):
    silver = jobs.silver_all(spark, odd, "products")
    _check(jobs.product_current(spark, odd), silver, "product_id")


def test_upsert_order_does_not_matter(spark, odd):
    """Upserting batches one at a time, in any order and twice, equals one merge."""
    bronze = read_bronze(spark, odd, "orders")
    silver = clean(bronze, "orders", None, "2024-06-02 09:30:00").cache()
    ids = [r[0] for r in silver.select("batch_id").distinct().collect()]
    random.Random(7).shuffle(ids)
    current = None
    for b in ids + ids[:2]:
        current = upsert_latest(current, silver.where(F.col("batch_id") == b), "order_id")
        current = current.checkpoint()
    once = upsert_latest(None, silver, "order_id")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, once.collect()))
    silver.unpersist()


def test_fact_history_keys(spark, odd):
    f = jobs.fact_orders_history(spark, odd)
    rows = f.collect()
    assert len(rows) == len({r["order_id"] for r in rows})
    cust = {r["customer_id"] for r in jobs.customer_current(spark, odd).collect()}
    hist = {r["order_id"]: r for r in jobs.order_history(spark, odd).collect()}
    import hashlib
    for r in rows:
        h = hist[r["order_id"]]
        want = hashlib.md5(h["customer_id"].encode()).hexdigest() if h["customer_id"] in cust else None
        assert r["customer_key"] == want


def test_stored_upserts_one_batch_at_a_time(spark, odd, tmp_path):
    """Upserting stored batches one by one, out of order and again, equals one merge."""
    from starloom.schemas import SILVER_SCHEMAS
    from starloom.sources.current_store import read_current, upsert_into

    silver = clean(read_bronze(spark, odd, "customers"), "customers", None, "2024-06-02 09:30:00")
    ids = sorted(r[0] for r in silver.select("batch_id").distinct().collect())
    path = str(tmp_path / "current")
    for b in ids[3:] + ids[:3] + ids[5:6]:
        upsert_into(spark, silver.where(F.col("batch_id") == b), path, "customer_id", compact_after=4)
    got = read_current(spark, path, SILVER_SCHEMAS["customers"])
    once = upsert_latest(None, silver, "customer_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
