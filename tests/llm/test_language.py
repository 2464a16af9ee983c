"""Languages of texts in two invented languages."""

import random

from starloom.llm import language


def _text(rng, lang):
    parts = {"aa": ["the", "ing", "sh", "wh", "er"], "bb": ["über", "sch", "keit", "ei", "pf"]}[lang]
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))


def test_learns_and_handles_odd_texts(spark, docs_of, none_of):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(900, None, "aa"), (901, "x", None)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(learned)
    new = spark.createDataFrame([(_text(rng, lang), lang) for lang in ["aa", "bb"] * 40], "text string, own string")
    found = new.select("own", language.identify("text", model).alias("f")).collect()
    assert all(r.f.lang == r.own and 0.5 < r.f.score <= 1 for r in found)
    odd = docs_of([" 123 !? "]).select("text", language.identify("text", model).alias("f")).collect()
    for r in odd:
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    nothing = language.fit(none_of)
    assert docs_of([]).select(language.identify("text", nothing).alias("f")).where("f.lang <> 'und'").count() == 0
