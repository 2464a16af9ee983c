"""Catalog tables and views: namespaces, Raw tables, loads by name, published models."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Catalog definitions (namespaces, table creation and replacement) are serialised
# within the driver, so jobs submitted side by side never race on the same name;
# the data writes themselves run concurrently.
_DDL_LOCK = threading.RLock()


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates the namespace when missing, in ``location`` when given (an existing one is kept)."""
    loc = f" LOCATION '{location}'" if location else ""
    with _DDL_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _same_path(a: str | None, b: str) -> bool:
    if a is None:
        return False
    strip = (lambda p: p.replace("file:", "").rstrip("/"))
    return strip(a) == strip(b)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: tuple[str, ...] = (), replace: bool = False) -> None:
    """Creates the namespace when missing, then the typed Parquet table.

    An existing table at the same location is kept (``replace=False``), so a
    re-run loads into the same table.  A table of that name elsewhere, or any
    table with ``replace=True``, is dropped and created anew; the tables are
    external, so dropping one never deletes data.
    """
    ns = name.rsplit(".", 1)[0] if "." in name else None
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    with _DDL_LOCK:
        if ns:
            create_namespace(spark, ns, location.rstrip("/").rsplit("/", 1)[0])
        if spark.catalog.tableExists(name):
            if not replace and _same_path(_location(spark, name), location):
                return
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{part} LOCATION '{location}'")


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Matches columns by name without regard to case; missing ones are NULL, extras dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        v = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(v.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    loc = _location(spark, name)
    if loc is None:
        raise ValueError(f"table {name} has no location")
    return loc


def load_by_name(spark: SparkSession, df: DataFrame, table: str, batch_id: str | None = None,
                 mode: str = "replace_batch") -> None:
    """Loads rows into a table partitioned by ``batch_id``, binding columns by name.

    With a batch id and ``replace_batch``, the partition is named in
    ``INSERT OVERWRITE``, which replaces exactly that batch (and empties it for
    an empty load), so re-loading changes nothing.  Without a batch id, every
    batch in the frame replaces its own partition in one distributed write
    (dynamic partition overwrite into the table's folder), after which the
    catalog picks up the partitions.  ``append`` adds rows, as a bulk copy does.
    """
    target = spark.table(table).schema
    if batch_id is None:
        if mode != "replace_batch":
            bind_by_name(df, target).write.insertInto(table)
            return
        bound = bind_by_name(df, target)
        (bound.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_location(spark, table)))
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
        spark.catalog.refreshTable(table)
        return
    body = T.StructType([f for f in target.fields if f.name != "batch_id"])
    bound = bind_by_name(df, body)
    view = f"__load_{abs(hash((table, batch_id))) % 10**9}"
    bound.createOrReplaceTempView(view)
    cols = ", ".join(f"`{f.name}`" for f in body.fields)
    verb = "INSERT OVERWRITE TABLE" if mode == "replace_batch" else "INSERT INTO"
    spark.sql(f"{verb} {_quote(table)} PARTITION (batch_id = '{batch_id}') "
              f"SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes a model as a view evaluated when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Publishes a model as a table fully rebuilt on every run.

    The rows go to a new folder under ``location``; only then does the catalog's table point to
    it.  Until that moment, and after a run that stops half-way, readers see the rows before.
    """
    return publish_tables(df.sparkSession, {name: write_version(df, location)})[name]


def write_version(df: DataFrame, location: str) -> tuple[str, T.StructType]:
    """Writes rows to a new folder under ``location`` that no table points to yet.

    Published tables are mostly digests in hex, which Zstandard halves and the default codec does not.
    """
    folder = f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression="zstd")
    return folder, df.schema


def publish_tables(spark: SparkSession, versions: dict[str, tuple[str, T.StructType]]) -> dict[str, DataFrame]:
    """Points tables to their new folders, one right after the other, and returns them."""
    with _DDL_LOCK:
        for name, (folder, schema) in versions.items():
            if spark.catalog.tableExists(name) and _columns(spark.table(name).schema) == _columns(schema):
                spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
                spark.catalog.refreshTable(name)
            else:
                create_table(spark, name, schema, folder, replace=True)
    return {name: spark.read.schema(schema).parquet(folder) for name, (folder, schema) in versions.items()}


def _columns(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema]
