"""Phrase collocations by dynamic itemset counting.

The table is cut into shards that are scanned in a cycle, over and over.  Phrases of all lengths
are counted in the same scans: a phrase becomes active as soon as both phrases that it holds with
one word less have reached the threshold, and is counted for exactly one cycle from there.  So
every phrase that reaches the threshold has an exact count, and most others are never counted.

When a phrase reached the threshold stands in a table of fixed size, indexed by the phrase's
hash, which every scan gets.  Two phrases that share an entry only mean that some phrase is
counted earlier or in vain.  Phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import find_words, hash_shingles, hash_spans, lower_case, mix, slices, utf8
from starloom.sources.fs import delete_folder

MIN_COUNT = 30
MAX_WORDS = 4
COVERED_PERCENT = 80
SHARDS = 2
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

_SLOT_BITS = 24
_NEVER = 255
_BITMAP = 32_768  # bits that Spark packs into one row
_READ_BYTES = 3 << 20


def shards_of(docs: DataFrame, n: int = SHARDS) -> list[DataFrame]:
    """The files of a Parquet table in up to ``n`` parts, one at least."""
    files = sorted(docs.inputFiles())
    parts = [files[i::n] for i in range(min(n, len(files)))]
    return [docs.sparkSession.read.schema(docs.schema).parquet(*part) for part in parts] or [docs]


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class _Phrases:
    """The phrases of some lower-case texts: a key for each length and first word."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, offsets = utf8(texts)
        self.starts, self.ends, first = find_words(self.data, offsets, PIECE_ENDS + SPACES)
        named = pc.dictionary_encode(langs)
        self.langs = named.dictionary.to_pylist()
        self.lang = np.repeat(named.indices.to_numpy(), np.diff(first))
        ends = np.zeros(256, bool)
        ends[list(PIECE_ENDS)] = True
        piece = np.searchsorted(np.flatnonzero(ends[self.data]), self.starts)
        self.text_of = text = np.repeat(np.arange(len(texts)), np.diff(first))
        new = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
        self.piece = np.concatenate([np.zeros(min(1, len(text)), np.int64), np.cumsum(new)])
        self.words = hash_spans(self.data, self.starts, self.ends)
        names = pa.array(self.langs, pa.large_string())
        data, offsets = utf8(names)
        self.salt = hash_spans(data, offsets[:-1], offsets[1:]) if self.langs else np.empty(0, np.uint64)

    def keys(self, length: int) -> np.ndarray:
        """The key of the phrase that begins at each word, as far as there are words left."""
        hashes = hash_shingles(self.words, length)
        return mix(hashes ^ mix(self.salt[self.lang[: len(hashes)]] + np.uint64(length)))

    def whole(self, length: int) -> np.ndarray:
        """The words at which a phrase within one piece begins."""
        n = max(0, len(self.words) - length + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1: length - 1 + n])

    def text(self, at: int, length: int) -> str:
        return b" ".join([self.data[a:b].tobytes() for a, b in
                          zip(self.starts[at: at + length], self.ends[at: at + length])]).decode("utf-8")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Phrases]:
    """Texts in portions of a few megabytes; those without any character are left out."""
    held: list[pa.RecordBatch] = []

    def portions() -> Iterator[_Phrases]:
        table = pa.concat_batches(held)
        held.clear()
        at = 0
        for part in slices(lower_case(table["text"]), _READ_BYTES):
            if pc.sum(pc.binary_length(part)).as_py():
                yield _Phrases(part, table["lang"].slice(at, len(part)))
            at += len(part)

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= _READ_BYTES:
            yield from portions()
    if held:
        yield from portions()


def _scan(shard: DataFrame, since: np.ndarray, step: int, cycle: int) -> DataFrame:
    """Counts of the phrases that are active in this step, and the step in which each became so."""
    shared = shard.sparkSession.sparkContext.broadcast(since)

    def counted(keys: np.ndarray, length: int, start: np.ndarray) -> pa.RecordBatch:
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), length, np.int32)),
             pa.array(start[first].astype(np.int32)), pa.array(n)], ["key", "length", "start", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = shared.value
        for seen in _read(batches):
            shorter = seen.keys(1)
            if step < cycle:
                yield counted(shorter, 1, np.zeros(len(shorter), np.int32))
            for length in range(2, MAX_WORDS + 1):
                at = seen.whole(length)
                reached = since[_slot(shorter)]
                start = np.maximum(reached[at], reached[at + 1]).astype(np.int64)
                active = (start <= step) & (step < start + cycle)
                shorter = seen.keys(length)
                yield counted(shorter[at[active]], length, start[active])

    return shard.mapInArrow(count, "key long, length int, start int, n long")


def _reached(phrases: DataFrame) -> np.ndarray:
    """The entries of the fixed table that belong to these phrases, as booleans.

    Packed into bits on the executors, so that the driver gets two megabytes at most.
    """
    slot = F.shiftrightunsigned("key", 64 - _SLOT_BITS)
    packed = (phrases.groupBy(F.floor(slot / _BITMAP).alias("place"))
              .agg(F.bitmap_construct_agg(slot % _BITMAP).alias("bits")).collect())
    out = np.zeros(1 << _SLOT_BITS, bool)
    for place, bits in packed:
        out[place * _BITMAP: (place + 1) * _BITMAP] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return out


def count_phrases(shards: list[DataFrame], root: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``key``, ``length`` and number (``n``) of every phrase of up to four words that occurs
    ``min_count`` times in its language.

    ``shards`` have columns ``text`` and ``lang``.  The counts so far are written under ``root``; those
    of a step are deleted once the next has taken them over.
    """
    spark, cycle = shards[0].sparkSession, len(shards)
    since = np.full(1 << _SLOT_BITS, _NEVER, np.uint8)
    step, last = 0, cycle
    while step < last:
        found = _scan(shards[step % cycle], since, step, cycle)
        if step:
            found = found.union(spark.read.parquet(f"{root}/counts-{step - 1}"))
        # Phrases that have had their whole cycle stay only if there are enough of them.
        (found.groupBy("key", "length", "start").agg(F.sum("n").alias("n"))
         .where(f"n >= {min_count} or start + {cycle - 1} > {step}").write.parquet(f"{root}/counts-{step}"))
        if step:
            delete_folder(spark, f"{root}/counts-{step - 1}")
        total = spark.read.parquet(f"{root}/counts-{step}").where(f"n >= {min_count}")
        step += 1
        new = _reached(total.where(f"length < {MAX_WORDS}")) & (since == _NEVER)
        if new.any():
            since[new] = step
            last = step + cycle
    return total.select("key", "length", "n")


def _names(shards: list[DataFrame], phrases: DataFrame) -> DataFrame:
    """The language and text of each phrase, and rows without a key for the number of all words."""
    wanted = phrases.sparkSession.sparkContext.broadcast(_reached(phrases))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seen in _read(batches):
            rows = [(None, lang, None, int(n)) for lang, n in zip(seen.langs, np.bincount(seen.lang, minlength=len(seen.langs)))]
            for length in range(2, MAX_WORDS + 1):
                at = seen.whole(length)
                keys = seen.keys(length)[at]
                near = wanted.value[_slot(keys)]
                keys, first = np.unique(keys[near], return_index=True)
                at = at[near][first]
                rows += [(key, seen.langs[seen.lang[i]], seen.text(i, length), 0) for key, i in zip(keys.view(np.int64).tolist(), at.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NAMED.types)], schema=_NAMED)

    texts = [shard.mapInArrow(names, "key long, lang string, phrase string, n long") for shard in shards]
    return reduce(DataFrame.union, texts).groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))


_NAMED = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _parts(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The keys of a phrase without its last and without its first word."""
    for phrases, langs in pairs:
        seen = _Phrases(phrases, langs) if len(phrases) else None
        first = np.flatnonzero(np.diff(seen.text_of, prepend=-1)) if seen else np.empty(0, int)
        sizes = np.diff([*first, len(seen.words)]) if seen else first
        parts = np.zeros((2, len(first)), np.uint64)
        for length in range(1, MAX_WORDS):
            own = sizes == length + 1
            if own.any():
                keys = seen.keys(length)
                parts[:, own] = keys[first[own]], keys[first[own] + 1]
        yield pa.StructArray.from_arrays([pa.array(p.view(np.int64)) for p in parts], ["part_a", "part_b"])


def _scored(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut, without those that a longer one covers."""
    none = F.array().cast("array<long>")
    named = (counts.where("length > 1").join(names.drop("n"), "key")
             .withColumn("parts", F.arrow_udf(_parts, "part_a long, part_b long")("phrase", "lang"))
             .select("key", "length", "n", "lang", "phrase", "parts.*").checkpoint())
    known = counts.where("length = 1").withColumns({"heads": none, "tails": none, "inner": none})
    made = []
    for length in range(2, MAX_WORDS + 1):
        a, b = (known.select(F.col("key").alias(part), F.concat(F.array("n"), side).alias(side), F.col("inner").alias(f"{part}_inner"))
                for part, side in (("part_a", "heads"), ("part_b", "tails")))
        inner = F.concat(F.array("part_a", "part_b"), "part_a_inner", "part_b_inner") if length > 2 else none
        known = (named.where(F.col("length") == length).join(a, "part_a").join(b, "part_b")
                 .select("key", "n", "lang", "phrase", "heads", "tails", inner.alias("inner")).checkpoint())
        made.append(known)
    made = reduce(DataFrame.union, made)
    longest = made.select(F.explode("inner").alias("key"), F.col("n").alias("around")).groupBy("key").agg(F.max("around").alias("around"))
    # ``heads`` and ``tails`` hold the counts of the first and last words, from the longest part down.
    cuts = F.expr("""array_min(transform(zip_with(reverse(heads), tails, (l, r) -> struct(l, r)), (cut, i) -> struct(
        (cast(2000000 as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cut.l + cut.r) as score, i, cut.l as l, cut.r as r)))""")
    return (made.join(longest, "key", "left").where(f"around is null or 100 * around < {COVERED_PERCENT} * n")
            .withColumn("cut", cuts).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))


def top_phrases(shards: list[DataFrame], root: str, k: int = 2_000, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``k`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language.  The score is 2,000,000 a / (l + r), rounded down: a million if the parts occur
    only together.  Phrases lie within one piece of a text, between marks such as commas and line
    ends; A-Z count as lower-case.  Ties go to the greater ``a``, then to the smaller text.  Null texts
    have no words; those with a null language are in the language ``und``.  ``root`` is a new folder
    in storage that the cluster shares.
    """
    shards = [s.select("text", F.coalesce("lang", F.lit("und")).alias("lang")) for s in shards]
    counts = count_phrases(shards, root, min_count)
    _names(shards, counts.where("length > 1")).write.parquet(f"{root}/names")
    names = counts.sparkSession.read.parquet(f"{root}/names")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(counts, names.where("key is not null")).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= k).join(names.where("key is null").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
