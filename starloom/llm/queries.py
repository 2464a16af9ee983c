"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (byte_pairs, chat, filter_audit, fingerprints, language, minhash, mixture, neighbours,
                          page_text, phrases, repeats, simhash, toxicity)
from starloom.sources.tables import job_root, read_table, table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The share of tokens that each language gets; the sources of a language get equal shares of it.
LANGUAGE_WEIGHTS = {("all", "en"): 0.55, ("all", "de"): 0.15, ("all", "fr"): 0.15, ("all", "es"): 0.15}
MAX_EPOCHS = 2
BATCH_ROWS = 1_000


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts.  Spark hands rows to Python in batches sized for short rows; texts can
    be long, so the session's batches are made smaller."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return read_table(spark, tables_dir, name)


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the byte-level vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def fold(column: str, folds: int) -> Column:
    """A fixed fold of each id, from the checksum of its text form; null ids are in fold 0."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.FactorizationMachine:
    """Trained on the labelled documents outside fold 0 of 5."""
    labels = read_texts(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.fit(read_texts(spark, tables_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the held-out fold."""
    docs = read_texts(spark, tables_dir, "documents")
    score = toxicity.toxicity("text", toxicity_model(spark, tables_dir))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def compare_edits(edits: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited_text``, and the likeness of the first to the
    second and to that of ``next_text``."""
    made = fingerprints.compare("text", "edited_text", "next_text")
    return edits.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), made.alias("made")).select(
        "doc_id", "n_chars", "edited_sha256", F.col("made.fingerprints")[0].alias("fingerprint"),
        F.col("made.fingerprints")[1].alias("edited_fingerprint"),
        F.col("made.likeness")[0].alias("near_edited"), F.col("made.likeness")[1].alias("near_next"))


def cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document earlier documents have in runs of 13, and a digest of the
    other words, joined by one space."""
    done = repeats.remove_repeats(read_texts(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("kept_text", r"[\t\n\x0B\f\r ]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id in its group of near-duplicates."""
    job_root(spark, "near-duplicates")
    done = simhash.near_duplicates(read_texts(spark, tables_dir, "documents"), max_bits=4, shingle_words=4)
    return done.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _digests(tokens: dict[int, bytes]):
    def digests(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = [np.asarray(ids.values, dtype="<u4") if ids.is_valid else np.empty(0, "<u4") for ids in part]
            yield pa.StructArray.from_arrays(
                [pa.array([len(ids) for ids in rows], pa.int64()),
                 pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in rows]),
                 pa.array([hashlib.sha256(text).hexdigest() for text in byte_pairs.token_bytes(part, tokens)])],
                ["n_tokens", "ids_sha256", "decoded_sha256"])
    return F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Encodes every text, decodes the ids, and returns their number and digests of both."""
    ranks = vocabulary()
    made = _digests({i: t for t, i in ranks.items()})(byte_pairs.encode(spark, "text", ranks))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return token_digests(spark, read_texts(spark, tables_dir, "documents"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for each vector whose id is divisible by 50."""
    vectors = read_texts(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), neighbours.fit(vectors), k=5)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_texts(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", page_text.extract("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that has not seen fold 1 of 3."""
    docs = read_texts(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language.identify("text", language.fit(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of a mixture by language and source, as long as all tokens there are."""
    job_root(docs.sparkSession, "mixture")
    return mixture.mix(docs, LANGUAGE_WEIGHTS, max_epochs=MAX_EPOCHS, seed=11, even_sources=True)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, language, source and epoch of every document that the mixture takes."""
    return mix_documents(read_texts(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "epoch")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every language, in every order of the filters."""
    counts = filter_audit.count_failures(spark, table_path(tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                         job_root(spark, "filter-audit"))
    return filter_audit.effects(counts)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document whose word shingles are nearly those of another, and whether it is kept."""
    job_root(spark, "similar-documents")
    return minhash.near_duplicates(read_texts(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    shards = phrases.shards_of(read_texts(spark, tables_dir, "documents"))
    return phrases.top_phrases(shards, job_root(spark, "phrases"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: digests of all turns and of what is learned.

    Turns are read in order and hashed as they come, so a conversation may have any length.
    """
    spark, ranks = turns.sparkSession, vocabulary()
    shared = spark.sparkContext.broadcast(ranks)
    made = chat.format_turns(spark, turns, ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, now, done = chat.Reader(shared.value), None, []

        def flush() -> pa.RecordBatch:
            rows = [(r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in done]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    if now:
                        done.append(now)
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = reader.turn(row["ids"])
                learned = chat.unescape(reader.text([i for i, m in zip(row["ids"], row["loss_mask"]) if m]))
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(reader.text(row["ids"]))
            if done:
                yield flush()
        if now:
            done.append(now)
            yield flush()

    return (made.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
