"""SimHash values, the trie join and the groups against brute force."""

import numpy as np
import random
import xxhash

from pyspark.sql import functions as F

from starloom.llm import simhash


def _plain(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 2 ** 63, 60)]
    for v in values[:]:
        for _ in range(6):
            values.append(v ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)))
    values = sorted(set(values))
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 4}
    found = set()
    for shift in range(0, 60, 12):
        turned = sorted((v << shift | v >> (64 - shift)) & (2 ** 64 - 1) for v in values)
        back = [(v >> shift | v << (64 - shift)) & (2 ** 64 - 1) for v in turned]
        for i, j in simhash.trie_join(np.array(turned, np.uint64), 4, 12):
            found |= {tuple(sorted((back[a], back[b]))) for a, b in zip(i.tolist(), j.tolist())}
    assert found == want


def test_groups_match_brute_force(docs_of, none_of):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(300)]
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    docs = docs_of(texts)
    rows = simhash.near_duplicates(docs).collect()
    prints = {(r.doc_id, r.text): _plain(r.text) for r in docs.collect()}
    assert sorted(r.fingerprint & (2 ** 64 - 1) for r in rows) == sorted(_plain(r.text) for r in docs.collect())
    group = {f: {f} for f in prints.values()}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update({f: merged for f in merged})
    for r in rows:
        own = group[r.fingerprint & (2 ** 64 - 1)]
        ids = [i for (i, _), f in prints.items() if f in own and i is not None]
        assert r.component_id == (min(ids) if ids else None)
    assert simhash.near_duplicates(none_of).count() == 0


def test_long_chains_are_one_component(spark):
    from starloom.llm.components import connected_components
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(edges.unionByName(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert {r.root for r in rows if r.node <= 300} == {0} and {r.root for r in rows if r.node > 300} == {900}
