"""Approximate nearest neighbours by adaptive dimension scans over inverted lists.

Vectors are dealt to the lists of their nearest centres, and a query reads the lists of the
centres nearest to it.  Within a list, vectors are rotated at random and scanned by blocks of
columns.  After each block, the distance so far says how large the whole distance is likely to
be; candidates that this test puts beyond the best found are given up before they are read
whole.  What remains is compared exactly, by the cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_TRAINING_VECTORS = 20_000
PROBED_SHARE = 0.7  # of the lists
MIN_PROBED = 16
CHUNK_ROWS = 4_096  # of a list that one group holds
BLOCK_COLUMNS = 16
CAUTION = 2.1  # the test's width in standard deviations


@dataclass(frozen=True)
class ListIndex:
    """Unit-length centres of the lists, and the rotation of the scanned vectors."""

    centres: np.ndarray
    rotation: np.ndarray

    def nearest(self, vector: list[float] | None, n: int) -> list[int]:
        """The ``n`` lists nearest to a vector; none if it takes no part."""
        unit = _unit(vector, self.centres.shape[1])
        if unit is None:
            return []
        return np.argsort(-(self.centres @ unit), kind="stable")[:n].tolist()


def _unit(vector: list[float] | None, size: int) -> np.ndarray | None:
    """The vector at length 1; None if it is null, zero, not finite or of another size."""
    if vector is None or len(vector) != size or None in vector:
        return None
    x = np.array(vector, np.float64)
    norm = np.sqrt((x ** 2).sum())
    return x / norm if np.isfinite(norm) and norm > 0 else None


def fit(vectors: DataFrame, column: str = "embedding", max_vectors: int = MAX_TRAINING_VECTORS,
        rounds: int = 8, seed: int = 3) -> ListIndex:
    """Finds centres for the vectors, from an even sample of about ``max_vectors`` of them."""
    total = vectors.count()
    even = F.pmod(F.xxhash64(column), F.lit(1_000_003)) / 1_000_003
    sample = [r[0] for r in vectors.where(even < max_vectors / max(1, total)).select(column)
              .limit(2 * max_vectors).collect() if r[0]]
    size = max((len(v) for v in sample), key=[len(v) for v in sample].count, default=1)
    units = [u for v in sample if (u := _unit(v, size)) is not None]
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    if not units:
        return ListIndex(np.eye(1, size), rotation)
    units = np.unique(units, axis=0)
    lists = max(1, min(len(units), round(math.sqrt(total) / 2)))
    centres = units[rng.choice(len(units), lists, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(units, 1 + len(units) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return ListIndex(centres, rotation)


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of vectors that may be among the ``k`` nearest; both are rotated units."""
    size = len(query)
    first = ((vectors[: 8 * k] - query) ** 2).sum(axis=1)
    if len(first) < k:
        return np.arange(len(vectors))
    best = np.partition(first, k - 1)[k - 1]
    alive, sums = np.arange(len(vectors)), np.zeros(len(vectors))
    for at in range(0, size, BLOCK_COLUMNS):
        to = min(size, at + BLOCK_COLUMNS)
        sums = sums + ((vectors[alive, at:to] - query[at:to]) ** 2).sum(axis=1)
        slack = (1 + CAUTION / math.sqrt(to)) ** 2 if to < size else 1.0
        near = sums * (size / to) <= best * slack + 1e-9
        alive, sums = alive[near], sums[near]
    return alive


def search(vectors: DataFrame, queries: DataFrame, index: ListIndex, k: int = 5,
           probed_share: float = PROBED_SHARE, id_column: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id, score.

    The score is the cosine in double precision; ties go to the smaller id.  A row with a
    query's own id is no candidate for it, nor is one without an id.  Vectors that are null or zero, hold a null or a
    number that is not finite, or differ in size from most take no part.  Lists are cut into
    chunks, so a list may hold any share of the vectors.
    """
    probes = max(MIN_PROBED, math.ceil(probed_share * len(index.centres)))

    def nearest(n: int):
        def lists(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in parts:
                yield pa.array([index.nearest(v, n) for v in part.to_pylist()], pa.list_(pa.int32()))
        return F.arrow_udf(lists, "array<int>")

    own = (vectors.select(F.col(id_column).alias("vec_id"), F.col(column).alias("vector"))
           .where("vec_id is not null").withColumn("list", F.explode(nearest(1)("vector"))))
    # One row per list.  Spark cannot tell how many rows the lists' queries and vectors come to, and might send those instead.
    chunks = F.broadcast(own.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks")))
    own = own.join(chunks, "list").select("list", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int").alias("chunk"), "vec_id", "vector")
    asked = (queries.select(F.col(id_column).alias("query_id"), F.col(column).alias("vector")).distinct()
             .withColumn("list", F.explode(nearest(probes)("vector"))).join(chunks, "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "query_id", "vector"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            ids = right["vec_id"].to_numpy()
            raw = np.array(right["vector"].to_pylist(), np.float64)
            norms = np.sqrt((raw ** 2).sum(axis=1))
            turned = raw / norms[:, None] @ index.rotation
            for query_id, vector in zip(left["query_id"].to_pylist(), left["vector"].to_pylist()):
                q = np.array(vector, np.float64)
                norm = np.sqrt((q ** 2).sum())
                others = ids != query_id if query_id is not None else np.ones(len(ids), bool)
                near = np.flatnonzero(others)[scan(q / norm @ index.rotation, turned if others.all() else turned[others], k)]
                scores = (raw[near] * q).sum(axis=1) / (norms[near] * norm)
                order = np.lexsort((ids[near], -scores))[:k]
                found += [(query_id, int(ids[near[i]]), float(scores[i])) for i in order]
        query, vec, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.groupBy("list", "chunk").cogroup(own.groupBy("list", "chunk"))
            .applyInArrow(compare, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
