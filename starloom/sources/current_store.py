"""Current tables keyed by a natural id, merged when they are read.

An upsert writes only the rows that it brings, to a folder of their own, and then publishes a
manifest that names it after the others.  Readers take the latest row of every id from all
folders: that of the greatest batch, then the greatest row.  ``compact`` puts the folders together
and changes no result.  The merge is associative and idempotent: batches can come one by one, all
at once, late or again.  A run that stops half-way leaves the table as it was.

A table that is compacted as it grows puts a folder together with the newer ones only when those
hold several times its rows.  So a row is written again a few times at most, however many upserts
follow, and the number of folders grows with the logarithm of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.latest import latest_per_key
from starloom.sources import manifests


GROWTH = 3  # a folder is put together with the newer ones when they hold so many times its rows


def _write(rows: DataFrame, path: str) -> tuple[str, int]:
    """Writes rows to a new folder; returns its name and their number."""
    folder, seen = f"data-{uuid.uuid4().hex}", Observation()
    rows.observe(seen, F.count("*").alias("rows")).write.parquet(f"{path}/{folder}")
    return folder, seen.get["rows"]


def _contents(manifest: dict) -> tuple[list[str], list[int]]:
    """The folders and their numbers of rows; 0 where a manifest does not say."""
    folders = manifest.get("folders", [])
    return folders, manifest.get("rows", [0] * len(folders))


def _outgrown(rows: list[int]) -> int:
    """The first folder whose newer ones hold ``GROWTH`` times its rows; the last if there is none."""
    return next(i for i, n in enumerate(rows) if sum(rows[i + 1:]) >= GROWTH * n or i == len(rows) - 1)


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: list[str], key: str | None, merged: bool) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])
    return rows if len(folders) == 1 and merged else latest_per_key(rows, key)


def upsert_into(spark: SparkSession, incoming: DataFrame, path: str, key: str, compact_after: int | None = None) -> None:
    """Upserts rows into the current table at ``path``, keyed by ``key``; writes only these rows.

    With ``compact_after``, a table with more folders than that is compacted as far as it has
    grown since (see above), and rows are stored as they come: they are merged when that happens
    or the table is read, not here as well.  Two upserts at the same time cannot both publish: the later one fails
    and can be run again.  Folders that no manifest names any more stay until they are cleaned up from outside.
    """
    last, manifest = manifests.newest(spark, path)
    folders, rows = _contents(manifest)
    merged = not compact_after
    folder, n = _write(latest_per_key(incoming, key) if merged else incoming, path)
    folders, rows = [*folders, folder], [*rows, n]
    manifests.publish(spark, path, last + 1, {"key": key, "folders": folders, "rows": rows, "merged": merged})
    if compact_after and len(folders) > compact_after:
        compact(spark, path, incoming.schema, _outgrown(rows))


def compact(spark: SparkSession, path: str, schema: T.StructType, first: int = 0) -> None:
    """Puts the table's folders, from the ``first`` on, together into one."""
    last, manifest = manifests.newest(spark, path)
    folders, rows = _contents(manifest)
    if len(folders) - first > 1:
        whole, n = _write(_read(spark, path, schema, folders[first:], manifest["key"], False), path)
        manifests.publish(spark, path, last + 1,
                          manifest | {"folders": [*folders[:first], whole], "rows": [*rows[:first], n], "merged": True})


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored current table: one row per id."""
    manifest = manifests.newest(spark, path)[1]
    return _read(spark, path, schema, manifest.get("folders", []), manifest.get("key"), manifest.get("merged", True))
