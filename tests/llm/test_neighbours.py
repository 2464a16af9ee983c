"""Recall and order of the neighbours against a full comparison."""

import re

import numpy as np

from starloom.llm import neighbours
from starloom.sources.tables import read_table


def _search(vectors, every, **settings):
    return neighbours.search(vectors, vectors.where(f"vec_id % {every} = 0"), neighbours.fit(vectors), **settings).collect()


def test_recall_on_the_delivered_vectors(spark, sf001):
    vectors = read_table(spark, sf001, "embeddings")
    rows = vectors.orderBy("vec_id").collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    data /= np.sqrt((data ** 2).sum(axis=1, keepdims=True))
    found = {}
    for r in _search(vectors, 10):
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q, own in found.items():
        scores = data @ data[ids == q][0]
        scores[ids == q] = -2
        best = ids[np.lexsort((ids, -scores))[:5]]
        hits += len(set(best.tolist()) & {v for v, _ in own.values()})
        assert sorted(own) == [1, 2, 3, 4, 5]
        assert all(abs(scores[ids == v][0] - s) < 1e-9 for v, s in own.values())
    assert len(found) == sum(i % 10 == 0 for i in ids) and hits / (5 * len(found)) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_small_ids(spark):
    rows = [(0, [1.0, 0.0]), (7, [2.0, 0.0]), (3, [4.0, 0.0]), (5, [0.0, 1.0]), (1, None), (2, [0.0, 0.0]),
            (4, [float("nan"), 1.0]), (6, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = [(r["rank"], r.vec_id, round(r.score, 6)) for r in _search(vectors, 100, probed_share=1.0)]
    assert sorted(found) == [(1, 3, 1.0), (2, 7, 1.0), (3, 5, 0.0)]
    assert _search(vectors.where("false"), 1) == []


def test_only_the_sizes_of_lists_are_broadcast(spark):
    """They are so without any estimate of sizes, which leaves out that a query is repeated for every list it reads."""
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(100)], "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), neighbours.fit(vectors))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.findall(r"HashJoin .*(Build\w+)", plan) == ["BuildRight"] * 2
