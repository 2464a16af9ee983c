"""Rows for the text operators; all texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", "   \t\n ", "one", "one two three four five six", "Ärger  über Öl 漢字 🙂 <|im_end|>"]


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    from starloom.sources.tables import job_root
    job_root(spark, "tests")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents with odd texts, a repeated row, a null id and a column named like a result."""
    def make(texts):
        rows = [(i, t, "en", "web") for i, t in enumerate([*ODD_TEXTS, *texts])]
        rows += [rows[-1], (None, "no id here", None, None)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return frame.withColumn("score", F.lit("own")).withColumn("n_words", F.lit("own"))
    return make


@pytest.fixture(scope="session")
def none_of(docs_of):
    return docs_of([]).where("false")
