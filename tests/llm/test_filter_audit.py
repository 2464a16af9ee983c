"""The filter audit against filters applied one after another."""

import random
import re
from itertools import permutations

from starloom.llm import filter_audit


def _failed(text, copy):
    words = re.findall(r"[^ \t-\r]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {f for f, fails in tests.items() if fails}


def _plain(docs, labels):
    lowest = -(1 << 63)
    rows = [(lowest if r.doc_id is None else r.doc_id, r.text or "", r.lang or "") for r in docs]
    least = {t: min(i for i, u, _ in rows if u == t) for _, t, _ in rows}
    rows = [(part, _failed(t, i > least[t]), (i, "quality") in labels, (i, "toxic") in labels) for i, t, part in rows]
    out, taken = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left, gone = [r for r in rows if r[0] == part], []
            for step, f in enumerate(order, 1):
                lost = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(f in r[1] for r in gone), sum(r[1] == {f} for r in rows if r[0] == part),
                    sum(r[2] for r in lost), sum(r[3] for r in lost)]
                taken[part, f] = taken.get((part, f), 0) + len(lost)
                gone += lost
    return {k: [*v, taken[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def test_effects_match_filters_in_turn(spark, docs_of, tmp_path):
    """Files arrive with the greatest ids first, so that the first document of a text keeps changing."""
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["word", "Word", f"w{i}", "50%", "WORD"]) if rng.random() < 0.1 else f"w{rng.randrange(900)}"
                      for _ in range(rng.choice([5, 250, 300]))) for i in range(30)]
    docs = docs_of(texts * 3)
    path = str(tmp_path / "documents.parquet")
    docs.orderBy(docs.doc_id.desc()).repartitionByRange(6, docs.doc_id.desc()).write.parquet(path)
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(0, 90, 2)] + [(8, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    known = {(r.doc_id, c) for r in labels.collect() for c in ("quality", "toxic") if r[c] == 1 and r.doc_id is not None}
    counts = filter_audit.count_failures(spark, path, labels, str(tmp_path / "audit"), micro_batches=6)
    rows = filter_audit.effects(counts).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == _plain(docs.collect(), known)
    assert len(rows) == 600 * 2


def test_an_empty_table_has_no_rows(spark, none_of, tmp_path):
    path = str(tmp_path / "documents.parquet")
    none_of.write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.effects(filter_audit.count_failures(spark, path, labels, str(tmp_path / "audit"))).count() == 0
