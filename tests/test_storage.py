"""Silver partitions, backfill resume, Raw loads by name, landing round trips."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.plans.pipeline import Layout, backfill_silver, batch_ids, clean_batch, load_raw, read_raw, read_silver
from starloom.sources.catalog import create_table, load_by_name
from starloom.sources.tables import read_bronze

NOW = "2024-06-02 09:30:00"


@pytest.fixture
def layout(tmp_path):
    return Layout(str(tmp_path / "root"), raw_ns=f"raw_{uuid.uuid4().hex[:8]}")


def _rows(df, drop=("processed_at",)):
    return sorted((tuple(r[c] for c in df.columns if c not in drop) for r in df.collect()), key=repr)


def test_replay_touches_only_its_partition(spark, odd, layout):
    bronze = read_bronze(spark, odd, "orders")
    ids = batch_ids(bronze)
    for b in ids:
        clean_batch(spark, bronze, "orders", layout, b, NOW)
    before = {b: _rows(read_silver(spark, layout, "orders", b), drop=()) for b in ids}
    clean_batch(spark, bronze, "orders", layout, ids[3], "2025-01-01 00:00:00")
    clean_batch(spark, bronze, "orders", layout, ids[3], "2025-01-01 00:00:00")
    for b in ids:
        after = _rows(read_silver(spark, layout, "orders", b), drop=())
        if b == ids[3]:
            assert _rows(read_silver(spark, layout, "orders", b)) == sorted((r[:-1] for r in before[b]), key=repr)
            assert len(after) == len(before[b])
        else:
            assert after == before[b]


def test_empty_batch_clears_its_partition(spark, odd, layout):
    bronze = read_bronze(spark, odd, "products")
    b = batch_ids(bronze)[0]
    clean_batch(spark, bronze, "products", layout, b, NOW)
    assert read_silver(spark, layout, "products", b).count() > 0
    clean_batch(spark, bronze.where(F.lit(False)), "products", layout, b, NOW)
    assert read_silver(spark, layout, "products", b).count() == 0


def test_backfill_resumes_and_is_idempotent(spark, odd, layout):
    bronze = read_bronze(spark, odd, "customers")
    ids = batch_ids(bronze)
    # A first run that stopped after three batches.
    backfill_silver(spark, bronze.where(F.col("batch_id").isin(ids[:3])), "customers", layout, NOW)
    first = {b: _rows(read_silver(spark, layout, "customers", b), drop=()) for b in ids[:3]}
    out = backfill_silver(spark, bronze, "customers", layout, "2025-02-02 00:00:00")
    for b in ids[:3]:
        assert _rows(read_silver(spark, layout, "customers", b), drop=()) == first[b]
    again = backfill_silver(spark, bronze, "customers", layout)
    assert out.count() == again.count() == bronze.where(F.col("CustomerID").isNotNull()).count()
    assert sorted(batch_ids(out)) == ids


def test_raw_load_by_name_replaces_batch(spark, odd, layout):
    bronze = read_bronze(spark, odd, "orders")
    backfill_silver(spark, bronze, "orders", layout, NOW)
    first = _rows(load_raw(spark, layout, "orders"), drop=())
    second = _rows(load_raw(spark, layout, "orders"), drop=())
    assert first == second
    raw = read_raw(spark, layout, "orders")
    assert dict(raw.schema.simpleString() and [(f.name, f.dataType.simpleString()) for f in raw.schema.fields])["processed_at"] == "timestamp_ntz"
    assert raw.where(F.col("batch_id").isNull()).count() == 0


def test_bind_by_name_ignores_case(spark, tmp_path):
    from pyspark.sql import types as T
    name = f"raw_{uuid.uuid4().hex[:8]}.t"
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()),
                           T.StructField("batch_id", T.StringType())])
    create_table(spark, name, schema, str(tmp_path / "t"), ("batch_id",))
    df = spark.createDataFrame([("x", "extra")], "A string, zzz string")
    load_by_name(spark, df, name, "b1")
    load_by_name(spark, df, name, "b1")
    rows = spark.table(name).collect()
    assert [(r["a"], r["b"], r["batch_id"]) for r in rows] == [("x", None, "b1")]


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_static_overwrite_replaces_every_batch(spark, odd, layout):
    from starloom.plans.silver import clean
    from starloom.sources.silver_store import write_batch
    bronze = read_bronze(spark, odd, "products")
    ids = batch_ids(bronze)
    write_batch(clean(bronze, "products", None, NOW), layout.silver("products"))
    one = clean(bronze.where(F.col("batch_id") == ids[0]), "products", None, NOW)
    write_batch(one, layout.silver("products"), overwrite="static")
    assert batch_ids(read_silver(spark, layout, "products")) == [ids[0]]


def test_backfill_recovers_a_half_written_batch(spark, odd, layout):
    bronze = read_bronze(spark, odd, "orders")
    ids = batch_ids(bronze)
    # A crashed run wrote this batch's partition but never recorded it in the ledger.
    clean_batch(spark, bronze, "orders", layout, ids[2], NOW)
    out = backfill_silver(spark, bronze, "orders", layout, NOW)
    want = bronze.where(F.col("OrderID").isNotNull() & F.col("CustomerID").isNotNull())
    assert out.count() == want.count()
    assert out.where(F.col("batch_id") == ids[2]).count() == want.where(F.col("batch_id") == ids[2]).count()


def test_emptied_batches_leave_no_old_rows(spark, odd, layout):
    from starloom.sources.silver_store import write_batch
    silver = backfill_silver(spark, read_bronze(spark, odd, "products"), "products", layout, NOW)
    load_raw(spark, layout, "products")
    ids = batch_ids(silver)
    # The first batch turns out to hold nothing, the second is not spoken for.
    rest = spark.createDataFrame(silver.where(F.col("batch_id").isin(ids[2:])).collect(), silver.schema)
    write_batch(rest, layout.silver("products"), covered=[ids[0], *ids[2:]])
    assert batch_ids(read_silver(spark, layout, "products")) == ids[1:]
    assert batch_ids(load_raw(spark, layout, "products")) == ids[1:]


def test_corrected_rows_leave_the_quarantine(spark, odd, layout):
    from starloom.plans.pipeline import quarantine_and_clean
    bronze = read_bronze(spark, odd, "products")
    first = quarantine_and_clean(spark, bronze, "products", layout, NOW)
    assert first.count() > 0
    fixed = bronze.withColumn("Price", F.lit("10.5")).withColumn("ProductID", F.lit("PROD_0001"))
    fixed = fixed.withColumn("StockQuantity", F.lit("1"))
    assert quarantine_and_clean(spark, fixed, "products", layout, NOW).count() == 0


def test_a_stopped_replay_keeps_the_old_rows(spark, odd, layout, monkeypatch):
    """Whether it stops while rows are written or just before they are published."""
    from starloom.plans import pipeline
    from starloom.sources import silver_store
    bronze = read_bronze(spark, odd, "orders")
    before = _rows(backfill_silver(spark, bronze, "orders", layout, NOW), drop=())
    batch = batch_ids(bronze)[2]

    def stop(*_):
        raise RuntimeError("stopped")

    broken = bronze.withColumn("OrderID", F.when(F.col("OrderID").isNotNull(), F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        clean_batch(spark, broken, "orders", layout, batch, NOW)
    with monkeypatch.context() as patched:
        patched.setattr(silver_store.manifests, "publish", stop)
        with pytest.raises(RuntimeError):
            clean_batch(spark, bronze, "orders", layout, batch, NOW)
    assert _rows(read_silver(spark, layout, "orders"), drop=()) == before
    assert _rows(pipeline.backfill_silver(spark, bronze, "orders", layout, NOW), drop=()) == before


def test_a_stopped_rebuild_keeps_the_published_table(spark, tmp_path):
    from starloom.sources.catalog import materialize_table
    name, path = f"gold_{uuid.uuid4().hex[:8]}.t", str(tmp_path / "t")
    materialize_table(spark.range(3), name, path)
    with pytest.raises(Exception, match="stopped"):
        materialize_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped")).cast("long")).alias("id")), name, path)
    assert spark.table(name).count() == 3
    materialize_table(spark.range(5), name, path)
    assert spark.table(name).count() == 5
