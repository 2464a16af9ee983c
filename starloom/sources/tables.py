"""Reading the delivered tables and locating a job's output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import BRONZE_BATCH_SCHEMAS, ENTITIES


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a named table in the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """A delivered entity, all batches, under the declared all-text schema."""
    return spark.read.schema(BRONZE_BATCH_SCHEMAS[entity]).parquet(
        table_path(tables_dir, f"bronze_{entity}"))


def read_all_bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All three delivered entities, keyed by entity name."""
    return {e: read_bronze(spark, tables_dir, e) for e in ENTITIES}


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of the Bronze object store: file_path, n_bytes, modified_at."""
    return read_table(spark, tables_dir, "landed_files")


def job_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by every executor, so
    outputs and checkpoints survive the loss of any machine.  A local session
    without that setting gets a scratch folder of its own; a cluster session
    without it is refused rather than writing to one machine's disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ctx = spark.sparkContext
        if not ctx.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", base)
        ctx.setCheckpointDir(os.path.join(base, "checkpoints"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return f"{base.rstrip('/')}/starloom/{name}-{uuid.uuid4().hex[:12]}"
