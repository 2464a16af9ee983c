"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from starloom.llm import minhash
from starloom.llm.words import lower_case


def _plain(rows):
    """The set of shingles and the component of every (id, text)."""
    sets = {}
    for key in rows:
        words = (key[1] or "").encode().lower().split()
        sets[key] = frozenset(tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and None not in (a[0], b[0]) and group[a] is not group[b] \
                    and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                merged = group[a] | group[b]
                group.update({k: merged for k in merged})
    return {k: (len(sets[k]), min(i for i, _ in group[k]) if k[0] is not None else None) for k in sets}


def _texts(rng):
    """Chains of edited copies, and many texts that share half of their words but are not alike."""
    texts = []
    for _ in range(20):
        words = [f"w{rng.randrange(3000)}" for _ in range(150)]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(150)] = f"new{rng.randrange(99)}"
    passage = " ".join(f"common{i}" for i in range(300))
    return texts + [passage + "".join(f" own{i}x{j}" for j in range(110)) for i in range(50)] + ["Two words", "two WORDS"]


def test_groups_match_all_pairs(docs_of, none_of, monkeypatch):
    monkeypatch.setattr(minhash, "SMALL_BUCKET", 4)  # so that those of the shared passage are large
    docs = docs_of(_texts(random.Random(3)))
    rows = minhash.near_duplicates(docs).collect()
    given = [(r.doc_id, r.text) for r in docs.collect()]
    want = _plain(given)
    expected = [(i, *want[i, t], i == want[i, t][1]) for i, t in given]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert minhash.near_duplicates(none_of).count() == 0


def _one_bucket(spark, texts):
    """Documents, their classes and the members of a single bucket that holds all of them."""
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = minhash.shingle_sets(lower_case(pa.array(texts)))
    keys, bits = (rows.view(np.int64).tolist() for rows in minhash.signatures(sets))
    classes = spark.createDataFrame([(i, len(s), keys[i], bits[i]) for i, s in enumerate(sets)],
                                    "id long, n long, bands array<long>, bits array<long>")
    return docs, classes, classes.selectExpr("id", "n", "7L as bucket")


def test_large_buckets_lose_no_pair(spark, monkeypatch):
    """Alike sets that share a single large bucket are found, at the very limit of similarity too."""
    monkeypatch.setattr(minhash, "SMALL_BUCKET", 4)
    texts = [" ".join(f"w{i}x{j}" for j in range(172)) for i in range(30)]  # 170 shingles
    texts += [f"{t} " + " ".join(f"more{i}x{j}" for j in range(i + 1)) for i, t in enumerate(texts)]  # up to 200
    texts.append(texts[0] + "".join(f" w{j}" for j in range(200)))  # too large to be like any other
    docs, classes, members = _one_bucket(spark, texts)
    roots = spark.createDataFrame([(3, 3), (33, 3)], "node long, root long")  # linked already
    pairs = minhash._left_pairs(members, roots, classes, docs, 85).collect()
    assert sorted(map(tuple, pairs)) == [(i, i + 30) for i in range(30) if i != 3]


def test_texts_around_a_passage_are_not_all_compared(spark):
    """Sets that are nearly alike, 0.83, differ by shingles of their own; no pair of them is left to compare."""
    passage = " ".join(f"common{i}" for i in range(300))
    docs, classes, members = _one_bucket(spark, [passage + "".join(f" own{i}x{j}" for j in range(30)) for i in range(40)])
    roots = spark.createDataFrame([], "node long, root long")
    assert minhash._left_pairs(members, roots, classes, docs, 85).count() == 0


def test_keys_follow_the_set_alone():
    """Order and repeats of shingles change nothing; sets in one call do not mix."""
    texts = lower_case(pa.array(["a b c d a b c d", "c d a b c d a b c", "x y z", "A b C d a b c d"]))
    keys, bits = minhash.signatures(minhash.shingle_sets(texts))
    assert keys.shape == (4, minhash.BANDS)
    assert np.array_equal(keys[0], keys[1]) and np.array_equal(keys[0], keys[3]) and not (keys[0] == keys[2]).any()
    assert np.array_equal(bits[0], bits[1]) and (bits[0] != bits[2]).any()


def test_bits_differ_little_for_alike_sets():
    """Sets at the limit of similarity stay below the bound, also tiny ones; sets that share half do not."""
    rng = np.random.default_rng(5)
    bound = minhash.max_differing_bits(85)
    for size in (17, 170, 1700):
        for _ in range(40):
            every = rng.integers(0, 2**64, 2 * size, np.uint64)
            alike, half = every[: size * 17 // 20], every[size // 2: size * 3 // 2]
            _, bits = minhash.signatures([every[:size], alike, half])
            near, far = (int(np.bitwise_count(bits[0] ^ other).sum()) for other in bits[1:])
            assert near <= bound < far
