"""Row filters and stamps."""

from pyspark.sql import functions as F

from starloom.operators.rows import require_keys, stamp_batch, stamp_dimension


def test_require_keys_keeps_blank_text(spark):
    # Made-up rows: blank and space-only ids are present, NULL ones are not.
    df = spark.createDataFrame([("", "c"), (" ", "c"), (None, "c"), ("o", None)], "o string, c string")
    assert sorted(r["o"] for r in require_keys(df, "o", "c").collect()) == ["", " "]


def test_stamp_batch_sets_or_keeps_the_batch(spark):
    df = spark.createDataFrame([("x", "b0")], "v string, batch_id string")
    set_ = stamp_batch(df, "b1", "2024-06-02 09:30:00").first()
    kept = stamp_batch(df, None, "2024-06-02 09:30:00").first()
    assert set_["batch_id"] == "b1" and kept["batch_id"] == "b0"
    assert list(df.columns) + ["processed_at"] == list(stamp_batch(df, None).columns)
    when = stamp_batch(df, "b1", "2024-06-02 09:30:00").select(
        F.date_format("processed_at", "yyyy-MM-dd HH:mm").alias("t")).first()["t"]
    assert when == "2024-06-02 09:30"


def test_dimension_stamps_are_equal(spark):
    df = spark.createDataFrame([("x",), ("y",)], "v string")
    rows = stamp_dimension(df).collect()
    assert all(r["created_at"] == r["updated_at"] for r in rows)
    assert len({r["created_at"] for r in rows}) == 1
