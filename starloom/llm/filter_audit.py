"""Which documents each quality filter removes, in every order of the filters.

The files of a table are read as a stream of micro-batches.  Four filters judge a text by itself.
The fifth removes copies: every document whose text a smaller id has.  Which documents these are
changes while files arrive, so the stream keeps the smallest id of every text as state.  When a
smaller one arrives, the document that was the first is counted anew: its old combination of
failed filters is taken back and the one with the fifth filter takes its place.

What the stream gives is the number of documents for each combination of failed filters.  The
effect of any order of filters follows from these few numbers.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 16, 32, 64  # bits of ``marks`` beside those of the filters A to D
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = b"#$%&*|"
TEXTS_PER_GROUP = 1_024

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_CAPITALS = bytes(b for b in range(256) if b not in _CAPITALS)


def failures(text: str | None) -> int:
    """The filters that a text fails by itself: bit 0 for A to bit 3 for D.

    A: too few words; B: too few different words; C: too many capitals; D: characters of markup.
    A null text counts as an empty one.
    """
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    capitals = len(data.translate(None, _NOT_CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | (len(data.translate(None, MARKUP)) < len(data)) << 3)


def judge(text: Column | str) -> Column:
    """The failed filters of a text column (``marks``) and a 128-bit digest of the text."""
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            rows = [t.as_py() or "" for t in part]
            yield pa.StructArray.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(t.encode("utf-8")) for t in rows], pa.binary()),
                 pa.array([failures(t) for t in rows], pa.int32())], ["digest", "marks"])

    return F.arrow_udf(judged, "digest binary, marks int")(text)


def _combine(groups: int):
    """Puts rows with the same text, part and marks together, so that a text with very many
    copies reaches its group as few rows."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[int]] = {}
            for doc_id, digest, part, marks in zip(*(c.to_pylist() for c in batch.columns)):
                own = found.setdefault((digest, part, marks), [doc_id, 0, 0])
                if doc_id < own[0]:
                    own[:2] = doc_id, 0
                own[1] += doc_id == own[0]
                own[2] += 1
            rows = [(int.from_bytes(k[0][:6], "big") % groups, *k, *v) for k, v in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _COMBINED.types)], schema=_COMBINED)
    return combine


_COMBINED = pa.schema([("group", pa.int64()), ("digest", pa.binary()), ("part", pa.string()), ("marks", pa.int32()),
                       ("least", pa.int64()), ("n_least", pa.int64()), ("n", pa.int64())])


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Brings the smallest ids of a group of texts up to date; returns changes of the counters.

    The state leads from a text's digest to its smallest id and to the documents that have it.
    """
    known = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()

    def move(firsts: dict, sign: int) -> None:
        """Counts documents as the first of their text (1) or as copies again (-1)."""
        for (part, marks), n in firsts.items():
            changes[part, marks] += sign * n
            changes[part, marks | COPY] -= sign * n

    for frame in frames:
        for digest, part, marks, least, n_least, n in zip(*(frame[c].tolist() for c in _COMBINED.names[1:])):
            changes[part, marks | COPY] += n
            before = known.get(digest)
            if before and before[0] < least:
                continue
            if before and before[0] > least:
                move(before[1], -1)
                before = None
            if before is None:
                before = known[digest] = (least, {})
            before[1][part, marks] = before[1].get((part, marks), 0) + n_least
            move({(part, marks): n_least}, 1)
    state.update((pickle.dumps(known),))
    rows = [(part, marks, n) for (part, marks), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "marks", "n"])


def count_failures(spark: SparkSession, path: str, labels: DataFrame, root: str,
                   micro_batches: int = 4) -> DataFrame:
    """Documents for each ``part`` (their ``lang``; null: empty) and combination of ``marks``.

    ``path`` is a Parquet table with ``doc_id``, ``text`` and ``lang``.  Its files arrive in
    about ``micro_batches`` batches, whatever their number, each of which reads ``labels``
    (``doc_id``, ``quality``, ``toxic``) once.  A null id counts as the smallest; rows that
    share an id are no copies of each other.  ``root`` is a new folder in storage that the
    cluster shares; it keeps the stream's progress and state, and the counters of each batch.
    """
    path = path.rstrip("/")
    table = spark.read.parquet(path)
    files = len(table.inputFiles())
    groups = max(1, math.ceil(table.count() / TEXTS_PER_GROUP))
    own = spark.newSession()  # its settings are for this stream alone
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    own.conf.set("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Every partition has a small store; none should reserve disk, nor be copied whole each time.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # A stream takes a folder or a pattern, so a pattern also serves tables that are a single file.
    docs = (own.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", max(1, math.ceil(files / micro_batches))).parquet(f"{path[:-1]}[{path[-1]}]")
            .select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"),
                    F.coalesce("lang", F.lit("")).alias("part"), judge("text").alias("own")))
    known = (labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"),
                  F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("bad")))
    marks = F.col("own.marks") + F.coalesce("good", F.lit(0)) + F.coalesce("bad", F.lit(0))
    changes = (docs.join(known, F.col("doc_id") == F.col("labelled"), "left")
               .select("doc_id", "own.digest", "part", marks.alias("marks"))
               .mapInArrow(_combine(groups), "group long, digest binary, part string, marks int, least long, n_least long, n long")
               .groupBy("group").applyInPandasWithState(_update, "part string, marks int, n long", "known binary",
                                                        "update", GroupStateTimeout.NoTimeout))
    counters = f"{root}/counters"
    schema = "part string, marks int, n long"
    spark.createDataFrame([], schema).write.parquet(f"{counters}/batch=-1")

    def keep(frame: DataFrame, batch: int) -> None:
        (frame.groupBy("part", "marks").agg(F.sum("n").alias("n")).coalesce(1)
         .write.mode("overwrite").parquet(f"{counters}/batch={batch}"))

    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    return spark.read.schema(schema).parquet(counters).groupBy("part", "marks").agg(F.sum("n").alias("n"))


def effects(counts: DataFrame) -> DataFrame:
    """What each filter does in every order: one row per part, ``filter_order`` and ``step``.

    ``kept`` counts the documents that are left after the step and ``removed`` those that it
    takes; ``redundant`` those that it would take had an earlier filter not done so, and
    ``unique_fails`` those that no other filter takes.  ``good_lost`` and ``toxic_lost`` are the
    labelled ones among the removed.  ``shapley`` is what the filter removes in all orders together.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    places = [(order, step) for order in orders for step in range(1, len(order) + 1)]
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}

    def of_place(values: list[int]) -> Column:
        return F.array(*map(F.lit, values))[F.col("place")]

    rows = (counts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(places) - 1))))
            .withColumn("own", of_place([bits[order[step - 1]] for order, step in places]))
            .withColumn("earlier", of_place([sum(bits[f] for f in order[: step - 1]) for order, step in places]))
            .withColumn("failed", F.col("marks").bitwiseAND(sum(bits.values()))))
    fails, gone = F.expr("failed & own <> 0"), F.expr("failed & earlier <> 0")

    def total(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * weight).otherwise(0))

    # Each of the filters that a document fails is the first of them in equally many orders.
    share = F.lit(len(orders)) / F.greatest(F.bit_count("failed"), F.lit(1))
    return (rows.groupBy("part", "place").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.expr("failed = own")).alias("unique_fails"),
        total(fails & ~gone & F.expr(f"marks & {GOOD} <> 0")).alias("good_lost"),
        total(fails & ~gone & F.expr(f"marks & {TOXIC} <> 0")).alias("toxic_lost"),
        total(fails, share.cast("long")).alias("shapley"))
        .select("part", F.array(*map(F.lit, orders))[F.floor(F.col("place") / len(FILTERS)).cast("int")].alias("filter_order"),
                (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), "kept", "removed", "redundant",
                "unique_fails", "good_lost", "toxic_lost", "shapley"))
