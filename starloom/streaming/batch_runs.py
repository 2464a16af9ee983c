"""Watching the landing listing and running the batch job once per complete batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.pipeline import Layout, run_complete_batches
from starloom.schemas import ENTITIES
from starloom.sources.csv import batch_scan
from starloom.sources.fs import path_exists
from starloom.streaming.arrivals import arrivals

log = logging.getLogger(__name__)

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# The fixed layout of Spark's binaryFile source; a file stream must declare it.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

RUN_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def listing_stream_from_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Objects arriving under the landing root as (file_path, n_bytes, modified_at).

    The binaryFile source is read without its content column, so only file
    metadata is collected.
    """
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").load(landing_root)
            .select(F.col("path").alias("file_path"), F.col("length").alias("n_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def watch_and_run(spark: SparkSession, listing: DataFrame, bronze: dict[str, DataFrame],
                  root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Runs the whole batch job once for each batch whose three files have arrived.

    The stream's state knows which entities of a batch have arrived, so a trigger reads new
    objects only.  Each run appends its quality report, tagged with the batch id, to a ``runs``
    table, which is also the ledger that keeps a replayed micro-batch from running a batch twice.
    Batches that are ready together are cleaned together.  Runs keep to the settings of the caller's
    session, not to those that Spark gives a stream.
    """
    runs_dir = f"{root}/watch/runs"

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        ready = sorted(r["batch_id"] for r in df.collect())  # one row per batch
        done = set()
        if path_exists(spark, runs_dir):
            done = {r[0] for r in spark.read.schema(RUN_SCHEMA).parquet(runs_dir)
                    .select("batch_id").distinct().collect()}
        todo = [b for b in ready if b not in done]
        for b, report in run_complete_batches(spark, bronze, Layout(f"{root}/pipeline"), todo):
            (report.select(F.lit(b).alias("batch_id"), *report.columns)
             .write.mode("append").parquet(runs_dir))
            log.info("ran batch %s", b)

    w = arrivals(listing, wait_minutes=None).writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Quality reports of every batch the watcher has run, tagged with the batch id."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/watch/runs")


def watch_landing(spark: SparkSession, landing_root: str, root: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Watches a landing folder and runs the batch job once per complete batch.

    Arrivals come from the binaryFile listing of the folder (metadata only) and
    each run reads its batch's CSV files, pruned to the batch folder.
    """
    bronze = {e: batch_scan(spark, landing_root, e) for e in ENTITIES}
    return watch_and_run(spark, listing_stream_from_landing(spark, landing_root), bronze, root,
                         checkpoint, trigger)
