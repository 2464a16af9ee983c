"""Makes a training corpus of ``documents``: stages that each work on what the last one kept.

``run`` applies all stages.  To recover from a failure cheaply, write each stage's result as
Parquet and give it to the next.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import queries, repeats, simhash, toxicity
from starloom.sources.tables import job_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that are more likely toxic than not."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows with a null id stay; of rows that share the smallest id, all stay.
    """
    job_root(spark, "near-duplicates")
    groups = simhash.near_duplicates(docs.where("doc_id is not null"), max_bits=4, shingle_words=4)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id"))
    return docs.join(later, F.col("doc_id") == F.col("later_id"), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of words that earlier documents have; texts with nothing left go."""
    cut = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.where("n_removed = 0 or kept_text <> ''").withColumn("text", text)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the documents of the target mixture; those of a second epoch come twice."""
    return queries.mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts of the texts, with digests of their ids and of the decoded text."""
    return queries.token_digests(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents of a folder of tables.

    Each stage's rows are kept in the cluster's shared checkpoint folder.
    """
    docs = queries.read_texts(spark, sf_dir, "documents")
    root = job_root(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
