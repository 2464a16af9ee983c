"""Silver Parquet: one folder per batch, published when it is whole.

A rewritten batch goes to a new folder beside the old one, and readers follow the newest
manifest (see ``sources.manifests``).  A replay that stops half-way thus leaves the old rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from hashlib import md5

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources import manifests

log = logging.getLogger(__name__)


def write_batch(df: DataFrame, path: str, batch_id: str | None = None,
                overwrite: str = "dynamic", covered: Collection[str] = ()) -> int:
    """Writes Silver partitioned by batch and returns the rows written.

    With a batch id, the frame is that batch and replaces exactly it, also when it is empty;
    other batches are untouched.  Without one, every batch in the frame replaces its own
    (``dynamic``), or, with ``overwrite='static'``, the frame replaces all of Silver.
    ``covered`` names the batches that the frame speaks for: those without rows in it are
    emptied if they were stored before.  All of this becomes visible at once, after the last
    row is written.  The row count is observed during the write, not by a second scan.
    """
    if overwrite not in ("dynamic", "static"):
        raise ValueError(f"overwrite must be 'dynamic' or 'static', not {overwrite!r}")
    spark = df.sparkSession
    if batch_id is not None:
        df, covered = df.withColumn("batch_id", F.lit(batch_id)), [*covered, batch_id]
    last, stored = manifests.newest(spark, path)
    obs = Observation(f"silver_write_{uuid.uuid4().hex}")
    folder = f"data-{uuid.uuid4().hex}"
    # The batch id stays in the files; folders by the digest of it let a reader open one batch alone.
    (df.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set("batch_id").alias("batches"))
     .withColumn("batch", F.md5("batch_id")).write.partitionBy("batch").parquet(f"{path}/{folder}"))
    seen = obs.get
    written = {b: f"{folder}/batch={md5(b.encode()).hexdigest()}" for b in seen["batches"]}
    kept = {} if overwrite == "static" else {b: f for b, f in stored.items() if b not in covered}
    manifests.publish(spark, path, last + 1, kept | written)
    log.info("wrote %d rows to %s (batches %s)", seen["rows"], path, sorted(written))
    return int(seen["rows"])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: str | None = None) -> DataFrame:
    """The published rows of all batches, or of one, whose folder alone is read."""
    folders = manifests.newest(spark, path)[1]
    wanted = [f"{path}/{f}" for b, f in folders.items() if batch_id in (None, b)]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 merge_schema: bool = False) -> DataFrame:
    """All Parquet under a prefix; a declared schema keeps ``batch_id`` as text."""
    r = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
