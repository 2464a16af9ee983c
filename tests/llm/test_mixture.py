"""Shares of a tree worked out by hand, and prefixes of a seeded order."""

from pyspark.sql import functions as F

from starloom.llm.mixture import mix, share_out
from starloom.llm.queries import mix_documents


def test_shortage_goes_to_siblings_before_ancestors():
    room = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    assert share_out(100, room, weights) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert share_out(190, {**room, ("a", "y"): 60}, weights) == {("a", "x"): 10, ("a", "y"): 60, ("b", "z"): 100}
    assert share_out(0, room, weights) == dict.fromkeys(room, 0)
    assert share_out(5, {}, {}) == {}


def test_leaves_give_a_prefix_of_whole_epochs(docs_of, none_of):
    docs = docs_of(["w " * n for n in range(1, 60)]).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "s").otherwise(F.col("source")))
    weights = {("all", "en", "s"): 0.8, ("all", "en", "web"): 0.2}
    size = F.regexp_count("text", F.lit(r"\S+"))
    total = docs.agg(F.sum(size)).first()[0]
    taken = mix(docs, weights, max_epochs=2)
    assert taken.columns == [*docs.columns, "epoch"]
    got = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    assert total - 130 <= sum(got.values()) <= total and got["s"] > got["web"]
    # A document of the second epoch is in the first one too.
    again = taken.where("epoch = 1").select("doc_id").exceptAll(taken.where("epoch = 0").select("doc_id"))
    assert again.count() == 0 and taken.where("epoch = 1").count() > 0
    assert sorted(map(repr, mix(docs, weights, max_epochs=2).collect())) == sorted(map(repr, taken.collect()))
    assert mix(none_of, weights).count() == 0


def test_a_large_source_gets_no_more_than_the_others(docs_of):
    """Of 4,000 words in one language, "big" holds 2,400, "mid" 1,400 and "small" 200."""
    source = F.expr("case when doc_id % 20 < 12 then 'big' when doc_id % 20 < 19 then 'mid' else 'small' end")
    docs = docs_of(["w " * 10] * 420).where("doc_id >= 20 and doc_id < 420").dropDuplicates(["doc_id"]).withColumn("source", source)
    got = {r.source: 10 * r["count"] for r in mix_documents(docs).groupBy("source").count().collect()}
    assert got == {"big": 1800, "mid": 1800, "small": 400}
