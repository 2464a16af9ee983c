"""Library streams over a landing folder the test fills in two waves."""

import datetime as dt

from starloom.plans import pipeline
from starloom.plans.silver import clean
from starloom.schemas import ENTITIES
from starloom.streaming import batch_runs, ingest

# Made-up deliveries for the test, with a repeated row, a keyless row and dirty values.
ORDERS = [
    ("ORD_000001", "CUST_0001", "PROD_0001", "2024-01-05", "2", "10.50", "21.00", " Delivered ", "UPI", None, "2024-02-01_06-00"),
    ("ORD_000001", "CUST_0001", "PROD_0001", "2024-01-05", "2", "10.50", "21.00", " Delivered ", "UPI", None, "2024-02-01_06-00"),
    ("ORD_000002", None, "PROD_0002", "1/7/2024", "two", "₹5", "5", "pending", None, "Pune ", "2024-02-01_06-00"),
    ("ORD_000003", "cust_0002", None, "2024-3-9", "1", "99", None, None, "cod", "दिल्ली", "2024-03-15_06-00"),
    ("ORD_000001", "CUST_0001", "PROD_0001", "2024-01-05", "2", "10.50", "21.00", "SHIPPED", "UPI", None, "2024-03-15_06-00"),
]


def test_batches_ready_together_are_cleaned_in_one_scan(spark, odd, monkeypatch, tmp_path):
    """Each has its own report all the same, equal to that of a run of its own."""
    from starloom.sources.tables import read_bronze

    bronze = {e: read_bronze(spark, odd, e) for e in ENTITIES}
    batches, landed = ["2024-02-01_06-00", "2024-03-15_06-00"], str(tmp_path / "listing")
    files = [(f"raw/{e}/batch_id={b}/{e}_000_000.csv", 1, dt.datetime(2024, 4, 1)) for e in ENTITIES for b in batches]
    spark.createDataFrame(files, batch_runs.LISTING_SCHEMA).write.parquet(landed)
    want = {(b, *r) for b in batches
            for r in pipeline.run_pipeline(spark, bronze, None, pipeline.Layout(str(tmp_path / "alone")), b).collect()}
    cleaned = []
    monkeypatch.setattr(pipeline, "clean", lambda rows, entity, *more: cleaned.append(entity) or clean(rows, entity, *more))
    stream = spark.readStream.schema(batch_runs.LISTING_SCHEMA).parquet(landed)
    batch_runs.watch_and_run(spark, stream, bronze, str(tmp_path / "root"), str(tmp_path / "ck")).awaitTermination()
    runs = batch_runs.read_runs(spark, str(tmp_path / "root")).collect()
    assert sorted(cleaned) == sorted(ENTITIES)
    assert len(runs) == len(want) == 32 and set(map(tuple, runs)) == want
