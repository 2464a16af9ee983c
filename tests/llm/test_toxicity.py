"""Toxicity on texts made up of neutral filler and invented insults."""

import numpy as np
import pyarrow as pa
import random

from pyspark.sql import functions as F

from starloom.llm import toxicity


def _corpus(n, seed):
    rng = random.Random(seed)
    filler = [f"word{i}" for i in range(400)]
    texts, labels = [], []
    for _ in range(n):
        own = rng.choices(filler, k=rng.randint(20, 400))
        bad = rng.random() < 0.2
        if bad:
            own.insert(rng.randrange(len(own)), rng.choice(["grubling", "sloffer", "nurkish"]))
        texts.append(" ".join(own))
        labels.append(int(bad))
    return texts, np.array(labels)


def _train(texts, labels):
    sets = next(toxicity.term_sets(iter([pa.array(texts)]))).to_pylist()
    return toxicity.train([np.frombuffer(s, np.uint64) for s in sets], labels)


def test_held_out_accuracy_and_inflected_insults():
    model = _train(*_corpus(1500, 1))
    texts, labels = _corpus(500, 2)
    assert ((model.scores(pa.array(texts)) >= 0.5) == labels).mean() > 0.98
    assert model.scores(pa.array(["you sloffering word1"]))[0] > 0.5


def test_learns_pairs():
    """Two terms are harmless apart and toxic together."""
    rng = random.Random(4)
    texts, labels = [], []
    for _ in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(["plain", *["mocking"] * a, *["villagers"] * b]))
        labels.append(int(a and b))
    scores = _train(texts, np.array(labels)).scores(pa.array(["plain mocking", "plain villagers", "mocking villagers"]))
    assert scores[2] > 0.5 > max(scores[:2])


def test_fit_on_tables_with_odd_rows(spark, docs_of, none_of):
    texts, labels = _corpus(300, 3)
    docs = docs_of(texts)
    marked = spark.createDataFrame([(i + 6, int(y)) for i, y in enumerate(labels)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marked)
    rows = docs.withColumn("score", toxicity.toxicity("text", model)).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    empty = toxicity.fit(none_of, marked.where("false"))
    assert none_of.select(toxicity.toxicity("text", empty)).count() == 0
    assert docs.select(toxicity.toxicity("text", empty).alias("s")).where(F.col("s") != 0.5).count() == 0
