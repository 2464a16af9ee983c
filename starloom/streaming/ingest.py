"""Streams over the Bronze landing folders.

Every stream reads new CSV files under ``<landing>/raw/<entity>/batch_id=<id>/``
with the declared all-text schema; ``batch_id`` comes from each file's own
folder.  Progress lives in a checkpoint, so a restart processes no file twice
and misses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.silver import clean
from starloom.schemas import BRONZE_BATCH_SCHEMAS, SILVER_SCHEMAS
from starloom.sources.csv import READ_OPTIONS, entity_root
from starloom.sources.current_store import read_current, upsert_into

# Poll interval when a stream runs continuously.
DEFAULT_POLL = "30 seconds"


def _trigger(writer, trigger: str | None):
    """``None`` runs until caught up (availableNow); otherwise a processing-time poll
    such as ``DEFAULT_POLL``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def read_bronze_stream(spark: SparkSession, landing_root: str, entity: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving CSV files of an entity, with batch_id from each file's folder."""
    r = (spark.readStream.schema(BRONZE_BATCH_SCHEMAS[entity]).options(**READ_OPTIONS)
         .option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.csv(entity_root(landing_root, entity)).where(F.col("batch_id").isNotNull())


def ingest_new_files(spark: SparkSession, landing_root: str, entity: str, silver_dir: str,
                     checkpoint: str, trigger: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleans arriving files into Silver, each file exactly once.

    The Parquet sink keeps its own commit log, so the output folder must be
    separate from the batch Silver folders.
    """
    cleaned = clean(read_bronze_stream(spark, landing_root, entity, max_files_per_trigger),
                    entity, None, None)
    w = (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("batch_id").outputMode("append"))
    return _trigger(w, trigger).start(silver_dir)


def stream_batch_counts(spark: SparkSession, landing_root: str, out_dir: str, checkpoint: str,
                        trigger: str | None = None,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running per-batch counts of orders rows read and kept.

    The counts are streaming aggregate state kept in the checkpoint.  The
    result has one row per batch, so each trigger rewrites it whole.  The state
    is split into ``spark.sql.shuffle.partitions`` parts, fixed by the checkpoint
    at the first start; since it holds one row per delivery, ``state_partitions``
    can set a smaller number for this stream alone, in a child session that
    shares the cluster but not the caller's settings.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    src = read_bronze_stream(spark, landing_root, "orders", max_files_per_trigger)
    kept = F.col("OrderID").isNotNull() & F.col("CustomerID").isNotNull()
    counts = src.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_read"),
                                         F.count_if(kept).alias("rows_kept"))

    def publish(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    return _trigger(w, trigger).start()


# Folders of the history that readers merge before it is compacted.
MAX_FOLDERS = 20


def merge_into_history(spark: SparkSession, incoming: DataFrame, history_dir: str,
                       compact_after: int = MAX_FOLDERS) -> None:
    """Upserts cleaned orders into the history, keyed by order id (see ``upsert_into``).

    Replaying a micro-batch, or a late file of an older batch, never overwrites
    newer rows: per order the row of the greatest batch (then the greatest row) wins.
    """
    upsert_into(spark, incoming.select(*SILVER_SCHEMAS["orders"].fieldNames()), history_dir,
                "order_id", compact_after)


def stream_order_history(spark: SparkSession, landing_root: str, history_dir: str,
                         checkpoint: str, trigger: str | None = None, compact_after: int = MAX_FOLDERS,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upserts arriving orders files into the order history."""
    src = read_bronze_stream(spark, landing_root, "orders", max_files_per_trigger)
    cleaned = clean(src, "orders", None, None)

    def merge(df: DataFrame, epoch_id: int) -> None:
        merge_into_history(df.sparkSession, df, history_dir, compact_after)

    w = cleaned.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, trigger).start()


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The stored order history."""
    return read_current(spark, history_dir, SILVER_SCHEMAS["orders"])
