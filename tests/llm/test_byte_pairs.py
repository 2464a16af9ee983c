"""Ids against the tiktoken library, and the way back to the text."""

import random

import pyarrow as pa
import pytest
import tiktoken

from starloom.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def ranks():
    return queries.vocabulary()


def _texts():
    rng = random.Random(1)
    made = ["".join(rng.choices("ab \n'.1é漢🙂stheing\x00", k=rng.randint(1, 300))) for _ in range(400)]
    return ["-" * 20_000, "=-" * 999 + "=", "a" * 200, "   a  b\n\n c ", " " * 60 + "x", "don't we'll 123,45", "word " * 5000, *made]


def test_ids_equal_the_library(spark, docs_of, none_of, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = docs_of(_texts())
    coded = docs.select("text", byte_pairs.encode(spark, "text", ranks).alias("ids"))
    for r in coded.select("text", "ids", byte_pairs.decode(spark, "ids", ranks).alias("data")).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.data).decode() == (r.text or "")
    assert none_of.select(byte_pairs.encode(spark, "text", ranks)).count() == 0


def test_long_texts_are_cut_where_pieces_end(monkeypatch, ranks):
    whole = byte_pairs.Encoder(byte_pairs.Merges(ranks)).encode(_texts())
    monkeypatch.setattr(byte_pairs, "_PART_CHARS", 40)
    assert byte_pairs.Encoder(byte_pairs.Merges(ranks)).encode(_texts()) == whole


def test_bytes_of_a_part_of_an_array():
    ids = pa.array([[0], [1, 0], None, []], pa.list_(pa.int32()))
    assert list(byte_pairs.token_bytes(ids[1:], {0: b"a", 1: b"b"})) == [b"ba", b"", b""]
