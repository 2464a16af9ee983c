"""Batch jobs with storage: backfill, Raw loads and the Bronze-to-Gold run.

A ``Layout`` names every folder of a deployment under one root, which should
lie in storage shared by the cluster.  Catalog namespaces hold the Raw tables
and the published Gold tables; all tables are external and live under the root.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import STANDARD_CHECKS, quality_report
from starloom.plans import marts, staging
from starloom.plans.silver import clean, quarantine
from starloom.schemas import ENTITIES, RAW_SCHEMAS, SILVER_COLUMNS, SILVER_SCHEMAS
from starloom.sources.catalog import create_table, load_by_name, materialize_table, materialize_view
from starloom.sources.fs import path_exists
from starloom.sources.listing import batch_manifest, latest_batch_id, require_complete
from starloom.sources.silver_store import read_batches, write_batch

log = logging.getLogger(__name__)

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Layout:
    root: str
    raw_ns: str = "raw"
    marts_ns: str = "marts"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def ledger(self, entity: str) -> str:
        return f"{self.root}/silver/_runs/{entity}"

    def raw_location(self, entity: str) -> str:
        return f"{self.root}/warehouse/{self.raw_ns}/{entity}"

    def raw_table(self, entity: str) -> str:
        return f"{self.raw_ns}.{entity}"

    def gold_location(self, name: str) -> str:
        return f"{self.root}/warehouse/{self.marts_ns}/{name}"

    def gold_table(self, name: str) -> str:
        return f"{self.marts_ns}.{name}"

    def reports(self) -> str:
        return f"{self.root}/runs"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"


def pinned_now(now=None) -> datetime:
    """One run timestamp shared by every table a run writes, as a UTC instant.

    A text or a naive time is read as UTC, so the stored instant does not depend
    on the session's time zone.
    """
    if now is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    return now if now.tzinfo else now.replace(tzinfo=timezone.utc)


def in_parallel(*calls):
    """Runs independent Spark jobs concurrently from the driver and returns their results.

    Each call submits its own distributed job; running them side by side keeps
    executors busy while one job waits on a small or single-file input.  Errors
    propagate to the caller.
    """
    if len(calls) == 1:
        return [calls[0]()]
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def batch_ids(df: DataFrame) -> list[str]:
    """The distinct batch ids of a frame, sorted; one row per delivery reaches the driver."""
    return sorted(r[0] for r in df.select("batch_id").where(F.col("batch_id").isNotNull())
                  .distinct().collect())


def read_silver(spark: SparkSession, layout: Layout, entity: str,
                batch_id: str | None = None) -> DataFrame:
    """Silver rows of an entity, or of one batch (only its folder is read)."""
    return read_batches(spark, layout.silver(entity), SILVER_SCHEMAS[entity], batch_id).select(*SILVER_COLUMNS[entity])


def clean_batch(spark: SparkSession, bronze: DataFrame, entity: str, layout: Layout,
                batch_id: str, now=None) -> int:
    """Cleans one batch into Silver, replacing only that batch, once all of it is written."""
    rows = write_batch(clean(bronze, entity, batch_id, pinned_now(now)), layout.silver(entity), batch_id)
    log.info("silver %s batch %s: %d rows", entity, batch_id, rows)
    return rows


def completed_batches(spark: SparkSession, layout: Layout, entity: str) -> set[str]:
    """Batch ids the backfill ledger records as finished."""
    if not path_exists(spark, layout.ledger(entity)):
        return set()
    return {r[0] for r in spark.read.schema(LEDGER_SCHEMA).parquet(layout.ledger(entity))
            .select("batch_id").distinct().collect()}


def backfill_silver(spark: SparkSession, bronze: DataFrame, entity: str, layout: Layout,
                    now=None) -> DataFrame:
    """Cleans every batch into Silver, each batch into its own partition.

    A ledger records finished batches.  The batches still missing are cleaned
    in one distributed job (one scan of Bronze), which publishes all of them
    at once, and a re-run after a stop cleans only what is still missing; a
    complete re-run writes nothing.
    """
    done = completed_batches(spark, layout, entity)
    missing = [b for b in batch_ids(bronze) if b not in done]
    if missing:
        ts = pinned_now(now)
        todo = bronze.where(F.col("batch_id").isin(missing))
        write_batch(clean(todo, entity, None, ts), layout.silver(entity), covered=missing)
        counts = (read_silver(spark, layout, entity).where(F.col("batch_id").isin(missing))
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")))
        present = {r["batch_id"]: r["rows"] for r in counts.collect()}
        ledger = [(b, int(present.get(b, 0)), ts) for b in missing]
        spark.createDataFrame(ledger, LEDGER_SCHEMA).write.mode("append").parquet(layout.ledger(entity))
    return read_silver(spark, layout, entity)


def quarantine_and_clean(spark: SparkSession, bronze: DataFrame, entity: str, layout: Layout,
                         now=None) -> DataFrame:
    """Sets aside problem rows in a quarantine table while clean rows flow on to Silver.

    The quarantine (delivered text unchanged, with reasons) is written partitioned
    by batch, replacing the batches that were delivered: one whose rows have all been
    corrected is emptied.  The Silver backfill runs side by side, so a quarantined row never holds back the clean ones.
    """
    rows = quarantine(bronze, entity)
    path = layout.quarantine(entity)

    in_parallel(lambda: write_batch(rows, path, covered=batch_ids(bronze)), lambda: backfill_silver(spark, bronze, entity, layout, now))
    return read_batches(spark, path, rows.schema).select(*rows.columns)


def ensure_raw_table(spark: SparkSession, layout: Layout, entity: str) -> str:
    """Creates the entity's Raw table (partitioned by batch) when missing."""
    name = layout.raw_table(entity)
    create_table(spark, name, RAW_SCHEMAS[entity], layout.raw_location(entity), ("batch_id",))
    return name


def read_raw(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """The Raw table of an entity in its declared column order."""
    cols = RAW_SCHEMAS[entity].fieldNames()
    return spark.table(layout.raw_table(entity)).select(*cols)


def load_raw(spark: SparkSession, layout: Layout, entity: str,
             batches: list[str] | None = None) -> DataFrame:
    """Loads Silver batches (default: all) into the Raw table by column name.

    Each replaces its batch; a batch that Silver no longer has any rows of is emptied.
    """
    table = ensure_raw_table(spark, layout, entity)
    silver = read_silver(spark, layout, entity)
    if batches is None:
        load_by_name(spark, silver, table)
        batches = sorted(set(batch_ids(spark.table(table))) - set(batch_ids(silver)))  # emptied since
    for b in batches:
        load_by_name(spark, silver.where(F.col("batch_id") == b), table, b)
    spark.catalog.refreshTable(table)
    return read_raw(spark, layout, entity)


def run_pipeline(spark: SparkSession, bronze: dict[str, DataFrame], listing: DataFrame | None,
                 layout: Layout, batch_id: str | None = None, now=None,
                 checks=STANDARD_CHECKS, strict: bool = False) -> DataFrame:
    """Takes one batch from Bronze to Gold and returns its quality report.

    Picks the latest batch unless one is named, refuses an incomplete batch
    (and, with ``strict``, one that holds malformed integer or money text),
    writes the batch's Silver partitions, replaces its Raw partitions, publishes
    the staging views over that batch and rebuilds the three Gold tables.  Every
    other batch in Silver and Raw is left as it was, and a re-run gives the same
    tables.  Without a listing, the caller names a batch that it knows to be complete.
    """
    bid = batch_id or latest_batch_id(listing)
    if listing is not None:
        require_complete(batch_manifest(listing), bid)
    if strict:
        from starloom.plans.ingest import require_accepted  # builds on this module
        require_accepted(bronze, bid)
    ts = pinned_now(now)
    in_parallel(*[lambda e=e: clean_batch(spark, bronze[e], e, layout, bid, ts) for e in ENTITIES])
    return build_gold(spark, layout, bid, ts, checks)


def run_complete_batches(spark: SparkSession, bronze: dict[str, DataFrame], layout: Layout, batches: list[str],
                         now=None, checks=STANDARD_CHECKS) -> Iterator[tuple[str, DataFrame]]:
    """Runs batches known to be complete, one after the other, and yields each with its quality report.

    Every batch is run as ``run_pipeline`` runs it, but all of them are cleaned in one scan of Bronze,
    which need not be stored by batch.  A batch is loaded and published when its turn comes.
    """
    if not batches:
        return
    ts = pinned_now(now)

    def clean_all(entity: str) -> None:
        rows = bronze[entity].where(F.col("batch_id").isin(batches))
        write_batch(clean(rows, entity, None, ts), layout.silver(entity), covered=batches)

    in_parallel(*[lambda e=e: clean_all(e) for e in ENTITIES])
    for b in batches:
        yield b, build_gold(spark, layout, b, ts, checks)


def build_gold(spark: SparkSession, layout: Layout, bid: str, now=None, checks=STANDARD_CHECKS) -> DataFrame:
    """Takes a batch that is in Silver on to Raw, the staging views and Gold, and returns its quality report."""
    ts = pinned_now(now)
    in_parallel(*[lambda e=e: load_raw(spark, layout, e, [bid]) for e in ENTITIES])
    stg = {}
    for e in ENTITIES:
        view = staging.STAGING_MODELS[e](read_raw(spark, layout, e).where(F.col("batch_id") == bid))
        stg[e] = materialize_view(view, f"stg_{e}")
    return quality_report(publish_star_schema(stg, layout, ts), checks)


def publish_star_schema(stg: dict[str, DataFrame], layout: Layout, now=None) -> dict[str, DataFrame]:
    """Rebuilds the three Gold tables from staging rows and returns them as stored.

    The dimensions are written first and the fact is built from the stored
    dimensions, so neither the fact nor any later check re-derives them from
    the deliveries; checks then read only the columns they test.
    """
    ts = pinned_now(now)
    dc, dp = in_parallel(
        lambda: materialize_table(marts.dim_customers(stg["customers"], ts),
                                  layout.gold_table("dim_customers"), layout.gold_location("dim_customers")),
        lambda: materialize_table(marts.dim_products(stg["products"], ts),
                                  layout.gold_table("dim_products"), layout.gold_location("dim_products")))
    fact = materialize_table(marts.fact_orders(stg["orders"], dc, dp),
                             layout.gold_table("fact_orders"), layout.gold_location("fact_orders"))
    return {"dim_customers": dc, "dim_products": dp, "fact_orders": fact}


def run_all_batches(spark: SparkSession, bronze: dict[str, DataFrame], listing: DataFrame,
                    layout: Layout, replay: str | None = None) -> DataFrame:
    """Runs every complete batch in order, then ``replay`` again, and counts the rows of each layer.

    Incomplete batches are left out.  Every run's quality report is added to the table of runs.
    """
    batches = batch_ids(batch_manifest(listing).where("complete"))
    runs = batches + [b for b in batches if b == replay]
    for b in runs:
        report = run_pipeline(spark, bronze, None, layout, b)
        (report.select(F.lit(b).alias("batch_id"), F.current_timestamp().alias("reported_at"), *report.columns)
         .write.mode("append").parquet(layout.reports()))
    stored = [("silver", e, read_silver(spark, layout, e)) for e in ENTITIES]
    stored += [("raw", e, read_raw(spark, layout, e)) for e in ENTITIES]
    if runs:
        stored += [("gold", e, spark.table(layout.gold_table(name)).withColumn("batch_id", F.lit(runs[-1])))
                   for e, name in zip(("customers", "products", "orders"), ("dim_customers", "dim_products", "fact_orders"))]
    counts = [rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
              .select(F.lit(layer).alias("layer"), F.lit(e).alias("entity"), "batch_id", "n_rows") for layer, e, rows in stored]
    return reduce(DataFrame.unionByName, counts)
