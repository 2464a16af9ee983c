"""Word and shingle hashes against plain Python."""

import pyarrow as pa

from starloom.llm import words


def test_equal_words_have_equal_hashes_and_others_differ():
    texts = ["a b  c", None, "", " b a\n", "c", "x y z é a", "ab", "\x00b b"]
    hashes, first = words.hash_words(pa.array(texts))
    found = [hashes[a:b].tolist() for a, b in zip(first, first[1:])]
    plain = [(t or "").encode().split() for t in texts]
    assert [len(x) for x in found] == [len(x) for x in plain]
    names = {}
    for own, plain_own in zip(found, plain):
        for h, w in zip(own, plain_own):
            assert names.setdefault(h, w) == w
    assert len(names) == len({w for own in plain for w in own})


def test_long_words_cross_blocks():
    long = "x" * (3 << 20)
    hashes, first = words.hash_words(pa.array([f"a {long} b", long, "b"]))
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and first.tolist() == [0, 3, 4, 5]


def test_shingles_stay_within_texts():
    hashes, first = words.hash_words(pa.array(["a b c d", "b c d", "a b", "", "b c d"]))
    shingles, begin = words.shingles_by_text(hashes, first, 3)
    assert begin.tolist() == [0, 2, 3, 4, 4, 5]
    assert shingles[1] == shingles[2] == shingles[4] and len(set(shingles.tolist())) == 3


def test_slices_cover_all_rows():
    texts = pa.array(["x" * 50, None, "y" * 500, "", "z"])
    assert [t for s in words.slices(texts, 60) for t in s.to_pylist()] == texts.to_pylist()
