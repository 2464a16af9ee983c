"""Batches reported by the stream of landed objects: complete, timed out, once each."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.streaming import arrivals
from starloom.streaming.batch_runs import LISTING_SCHEMA

START = dt.datetime(2024, 2, 1, 6)


def _objects(*landed):
    """Listing rows, made up for the test, of (batch, entity, minutes after the start)."""
    return [(f"raw/{entity}/batch_id={batch}/part.csv", 9, START + dt.timedelta(minutes=m)) for batch, entity, m in landed]


def _run(spark, folder, rows):
    """Lands objects, runs the stream until it has seen them and returns all batches reported so far."""
    spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/listing")
    stream = spark.readStream.schema(LISTING_SCHEMA).parquet(f"{folder}/listing")
    arrivals.report_arrivals(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return sorted((r.batch_id, r.complete, (r.decided_at - START).total_seconds() / 60, r.missing)
                  for r in arrivals.read_arrivals(spark, f"{folder}/out").collect())


def test_batches_are_reported_once(spark, tmp_path):
    folder = str(tmp_path)
    whole = ("a", True, 120.0, None)
    # The last entity of "a" arrives exactly when its wait ends; "b" still waits for two.
    first = _objects(("a", "orders", 120), ("a", "customers", 0), ("a", "products", 5), ("b", "orders", 100))
    assert _run(spark, folder, first) == [whole]
    # An object that is no batch data moves time on; the wait of "b" ends without a further file of it.
    assert _run(spark, folder, [("raw/orders/_SUCCESS", 0, START + dt.timedelta(minutes=300))]) == [
        whole, ("b", False, 220.0, "customers,products")]
    # Later files of decided batches change nothing; files of "c" that come too late do not count.
    late = _objects(("a", "orders", 310), ("b", "customers", 310), ("b", "products", 310), ("c", "products", 310),
                    ("c", "customers", 320), ("c", "orders", 431), ("d", "returns", 600))
    assert _run(spark, folder, late) == [whole, ("b", False, 220.0, "customers,products"), ("c", False, 430.0, "orders")]


def test_clock_ends_waits_when_nothing_lands(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(_objects(("a", "orders", 0)), LISTING_SCHEMA).write.parquet(f"{folder}/listing")
    listing = arrivals.with_clock(spark.readStream.schema(LISTING_SCHEMA).parquet(f"{folder}/listing"))
    query = (arrivals.arrivals(listing).writeStream.format("memory").queryName("timed_out")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(processingTime="1 second").start())
    try:
        for _ in range(60):
            query.awaitTermination(1)
            if spark.table("timed_out").count():
                break
        assert [(r.batch_id, r.complete, r.missing) for r in spark.table("timed_out").collect()] == [("a", False, "customers,products")]
    finally:
        query.stop()


def test_without_a_wait_a_batch_may_take_any_time(spark, tmp_path):
    folder = str(tmp_path / "listing")
    spark.createDataFrame(_objects(("a", "orders", 0), ("a", "products", 9000), ("a", "customers", 500)), LISTING_SCHEMA).write.parquet(folder)
    decided = arrivals.arrivals(spark.readStream.schema(LISTING_SCHEMA).parquet(folder), wait_minutes=None)
    query = (decided.writeStream.format("memory").queryName("no_wait").trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}-checkpoint").start())
    query.awaitTermination()
    row = spark.table("no_wait").select("complete", F.unix_timestamp("decided_at").alias("at")).first()
    assert row.complete and row.at == int((START + dt.timedelta(minutes=9000)).replace(tzinfo=dt.timezone.utc).timestamp())
