"""Fingerprint likeness against exact containment of shingles."""

import random

import pyarrow as pa

from starloom.llm import fingerprints


def _shingles(text):
    words = text.split()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def test_likeness_is_near_containment_for_unequal_texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    long = " ".join(rng.choices(words, k=20000))
    part = " ".join(long.split()[3000:5000] + rng.choices(words, k=1000))
    a, b = fingerprints.sketch(pa.array([long, part]))
    exact = len(_shingles(long) & _shingles(part)) / len(_shingles(part))
    assert abs(fingerprints.likeness_of(a, b) - exact) < 0.08


def test_likeness_of_short_texts_is_containment():
    rng = random.Random(3)
    for size in range(8, 51):
        text = [f"w{i}" for i in rng.choices(range(5000), k=size)]
        edited = text[: size - size // 4] + ["new"] * (size // 4)
        a, b = _shingles(" ".join(text)), _shingles(" ".join(edited))
        found = fingerprints.likeness_of(*fingerprints.sketch(pa.array([" ".join(text), " ".join(edited)])))
        assert found == len(a & b) / min(len(a), len(b))


def test_columns(docs_of, none_of):
    docs = docs_of(["a b c d e f g h"])
    rows = docs.select("text", fingerprints.fingerprint("text").alias("f")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r.f) == r.f
    assert by_text[None] == by_text[""] == "" and by_text["one"] != ""
    assert docs.select(fingerprints.likeness(fingerprints.fingerprint("text"), fingerprints.fingerprint("text")).alias("x")).where("x <> 1").count() == 0
    made = docs.select("text", fingerprints.fingerprint("text").alias("f"), fingerprints.compare("text", "lang").alias("c")).collect()
    assert all(r.c.fingerprints[0] == r.f and r.c.likeness == [fingerprints.likeness_of(*r.c.fingerprints)] for r in made)
    assert none_of.select(fingerprints.fingerprint("text")).count() == 0
