"""Jobs that share a lasting folder."""

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.pipeline import Layout, read_silver


def _stamps(df):
    return {r[0]: r[1:] for r in df.groupBy("batch_id").agg(F.count("*"), F.max("processed_at")).collect()}


def test_backfill_and_replay_share_a_folder(spark, odd, tmp_path):
    root = str(tmp_path / "warehouse")
    first = _stamps(jobs.backfill_silver_orders(spark, odd, root=root))
    assert _stamps(jobs.backfill_silver_orders(spark, odd, root=root)) == first
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "warehouse/silver/orders").rglob("*.parquet")}
    jobs.replay_silver_orders(spark, odd, "2024-06-15_06-30", root=root)
    assert all(f.stat().st_mtime_ns == changed for f, changed in files.items())
    new = set((tmp_path / "warehouse/silver/orders").rglob("*.parquet")) - files.keys()
    assert {r[0] for r in spark.read.parquet(*map(str, new)).select("batch_id").distinct().collect()} == {"2024-06-15_06-30"}
    after = _stamps(read_silver(spark, Layout(root), "orders"))
    assert {b: n for b, (n, _) in after.items()} == {b: n for b, (n, _) in first.items()}


def test_merging_again_changes_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "warehouse")
    first = jobs.merge_product_current(spark, odd, root=root).drop("processed_at").collect()
    again = jobs.merge_product_current(spark, odd, root=root).drop("processed_at").collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)
