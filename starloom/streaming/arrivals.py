"""When a batch has landed: each batch is reported once, complete or timed out.

The stream keeps a small state for each batch: when the first data file of each entity arrived.
A trigger thus reads new objects only, however many have landed before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starloom.schemas import ENTITIES
from starloom.sources.listing import batch_files

WAIT_MINUTES = 120
# Objects may show up in the listing this much later than newer ones.
LATENESS = "10 minutes"


def with_clock(listing: DataFrame) -> DataFrame:
    """The stream of landed objects with a tick every second, so that waits end when nothing lands."""
    ticks = listing.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return listing.unionByName(ticks.select(
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("long").alias("n_bytes"),
        F.col("timestamp").alias("modified_at")))


def arrivals(listing: DataFrame, wait_minutes: int | None = WAIT_MINUTES, lateness: str = LATENESS,
             entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Each batch once: ``batch_id``, ``complete``, ``decided_at`` and ``missing``.

    A batch's wait starts with its first data file.  If every entity has one by the end of the wait,
    the batch is complete, and reported as soon as the last of them arrives.  Otherwise it is
    reported when the wait is over, with the entities that are missing.  Time is that of the landed
    objects; all of them move it on, also those that are no batch data.  Without ``wait_minutes``
    a batch may take any time.  Later files of a reported batch change nothing.
    """
    wait = None if wait_minutes is None else wait_minutes * 60_000_000

    def decide(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):  # no batch data
            return
        *first, reported = state.get if state.exists else (*[None] * len(entities), False)
        if reported:
            return
        for part in parts:
            for entity, at in part.groupby("entity")["at"].min().items():
                i = entities.index(entity)
                first[i] = int(at) if first[i] is None else min(first[i], int(at))
        end = None if wait is None else min(t for t in first if t is not None) + wait
        missing = sorted(e for e, t in zip(entities, first) if t is None or (end is not None and t > end))
        end_ms = None if end is None else -(-end // 1000)
        if missing and (end is None or state.getCurrentWatermarkMs() < end_ms):
            state.update((*first, False))
            if end is not None:
                state.setTimeoutTimestamp(end_ms)
            return
        state.update((*first, True))
        yield pd.DataFrame({"batch_id": [key[0]], "complete": [not missing], "at": [end if missing else max(first)],
                            "missing": [",".join(missing) or None]})

    if wait is not None:
        listing = listing.withWatermark("modified_at", lateness)
    counts = F.col("is_data") & F.col("entity").isin(*entities)
    files = batch_files(listing).select(F.when(counts, F.col("batch_id")).alias("batch_id"), "entity",
                                        F.unix_micros("modified_at").alias("at"), "modified_at")
    decided = files.groupBy("batch_id").applyInPandasWithState(
        decide, "batch_id string, complete boolean, at long, missing string",
        ", ".join(f"{e} long" for e in entities) + ", reported boolean", "append",
        GroupStateTimeout.NoTimeout if wait is None else GroupStateTimeout.EventTimeTimeout)
    return decided.select("batch_id", "complete", F.timestamp_micros("at").alias("decided_at"), "missing")


def report_arrivals(listing: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                    wait_minutes: int = WAIT_MINUTES) -> StreamingQuery:
    """Appends every decided batch to the table at ``output``; a restart repeats and misses none."""
    w = arrivals(listing, wait_minutes).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start(output)


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """The batches reported so far."""
    return spark.read.schema("batch_id string, complete boolean, decided_at timestamp, missing string").parquet(output)
