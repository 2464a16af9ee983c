"""Substring dedup: word sequences that an earlier document has already are cut out.

Every run of ``window`` words is hashed, and equal hashes are repeats.  Windows that overlap make
up one maximal repeat.  Of the short shingles in a window, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, which choose the task that compares them.

Two measures keep the join small whatever is repeated.  Within the rows that a task reads, only
the first document with a window goes on to the join; the others are repeats already.  And the
join looks for the smallest document with a window, never for pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import find_words, hash_shingles, hash_words, slices

WINDOW_WORDS = 13
SEED_WORDS = 5
# Bytes of text whose windows a task looks at together.
_READ_BYTES = 4 << 20


def windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its text, its first word there, its hash and its anchor's hash."""
    words, first = hash_words(texts)
    counts = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    place = np.arange(len(text), dtype=np.int32)
    place -= np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)
    at = first[text] + place
    seeds = hash_shingles(words, min(SEED_WORDS, window))
    anchors = seeds[at]
    for k in range(1, window - SEED_WORDS + 1):
        np.minimum(anchors, seeds[at + k], out=anchors)
    return text, place, hash_shingles(words, window)[at] if len(at) else anchors, anchors


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts small batches together; the more texts are seen at once, the fewer windows go on."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= _READ_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _rows(bucket, key, doc_id, place, hashes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(key, pa.binary()), pa.array(doc_id, pa.binary()),
         pa.array(place, pa.binary()), pa.array(hashes, pa.binary())],
        ["bucket", "key", "doc", "place", "hashes"])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else values


def _repeated(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have a hash that also occurs with a smaller id."""
    order = np.lexsort((ids, hashes))
    begins = _runs(hashes[order])
    least = np.repeat(ids[order][begins], np.diff([*begins, len(order)]))
    out = np.zeros(len(order), bool)
    out[order] = ids[order] > least
    return out


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows of ``key`` and ``places``: the first words of windows that are repeats.

    ``docs`` has columns ``key`` (tells rows apart), ``doc`` (the id that decides which is the
    earlier document) and ``text``.  A row may come in parts, each with some of its places.
    """
    buckets = max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            at = 0
            for part in slices(batch["text"], _READ_BYTES):
                keys, ids = (batch[c].slice(at, len(part)).to_numpy() for c in ("key", "doc"))
                at += len(part)
                text, place, hashes, anchors = windows(part, window)
                later = _repeated(hashes, ids[text])
                bucket = np.where(later, -1, (anchors >> np.uint64(33)).astype(np.int64) % buckets)
                order = np.argsort(bucket, kind="stable")
                begins = _runs(bucket[order])
                for a, b in zip(begins, [*begins[1:], len(order)]):
                    some = order[a:b]
                    known = bucket[some[0]] < 0
                    yield _rows([int(keys[0] % buckets) if known else int(bucket[some[0]])],
                                [keys[text[some]].tobytes()], [ids[text[some]].tobytes()],
                                [place[some].astype(np.int32).tobytes()],
                                [None if known else hashes[some].tobytes()])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []

        def by_key(key, place):
            order = np.lexsort((place, key))
            begins = _runs(key[order])
            place = place[order]
            return pa.RecordBatch.from_arrays(
                [pa.array(key[order][begins]),
                 pa.array([place[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(place)])], pa.binary())],
                ["key", "places"])

        for batch in batches:
            for row in batch.to_pylist():
                key = np.frombuffer(row["key"], np.int64)
                place = np.frombuffer(row["place"], np.int32)
                if row["hashes"] is None:
                    yield by_key(key, place)
                else:
                    waiting.append([np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["doc"], np.int64), key, place])
        if waiting:
            hashes, ids, key, place = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            later = _repeated(hashes, ids)
            yield by_key(key[later], place[later])

    return (docs.select("key", "doc", "text")
            .mapInArrow(seed, "bucket int, key binary, doc binary, place binary, hashes binary")
            .repartitionById(buckets, "bucket").mapInArrow(extend, "key long, places binary"))


def _cut(text: bytes, places: list[bytes], window: int) -> tuple[bytes, int, int]:
    """The text without its covered words, how many words there were, how many were cut.

    Of the white space in and around a run of cut words, the piece with the most line breaks
    stays, so words that stood on different lines still do.
    """
    if not places:
        return text, len(text.split()), 0
    starts, ends, _ = find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    covered = np.zeros(len(starts) + 1, np.int64)
    begins = np.frombuffer(b"".join(places), np.int32)
    np.add.at(covered, begins, 1)
    np.add.at(covered, begins + window, -1)
    kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
    if not len(kept):
        return b"", len(starts), len(starts)
    out, at = [text[: starts[0]]], kept[0]
    for i in np.flatnonzero(np.diff(kept) > 1):
        last, following = kept[i], kept[i + 1]
        spaces = [text[a:b] for a, b in zip(ends[last:following], starts[last + 1: following + 1])]
        out += [text[starts[at]: ends[last]], max(spaces, key=lambda s: s.count(b"\n"))]
        at = following
    out += [text[starts[at]: ends[kept[-1]]], text[ends[-1]:]]
    return b"".join(out), len(starts), len(starts) - len(kept)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word is cut if it lies in a run of ``window`` words that also stands in a document with a
    smaller id.  ``kept_text`` is the text without these words, its other line breaks and spacing
    as they were; it is empty if no word is left.  Words end at ASCII white space.  Null texts
    have no words; rows with a null id count as the earliest.  Columns of ``docs`` with one of
    the new names are replaced.
    """
    new = ("kept_text", "n_words", "n_removed")
    pack = F.arrow_udf(_pack, "binary")
    identity = F.xxhash64(F.col(id_column), F.col(text_column))
    least = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    found = (find_repeats(docs.select(identity.alias("key"), least.alias("doc"), F.col(text_column).alias("text")), window)
             .groupBy("key").agg(F.collect_list("places").alias("places")))
    others = [c for c in docs.columns if c != text_column and c.lower() not in new]
    rows = docs.select(F.struct(*others).alias("own"), identity.alias("key"), pack(text_column).alias("packed"))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for packed, places in columns:
            rows = [_cut(_unpack(p), own or [], window) for p, own in zip(packed.to_pylist(), places.to_pylist())]
            texts, words, removed = zip(*rows) if rows else ((), (), ())
            originals = [_unpack(p) if p is not None else None for p in packed.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(originals, pa.binary()).cast(pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(words, pa.int64()), pa.array(removed, pa.int64())], [text_column, *new])

    # Filters on the results would otherwise be moved below and cut every text a second time.
    done = F.arrow_udf(cut, f"`{text_column}` string, kept_text string, n_words long, n_removed long").asNondeterministic()
    out = rows.join(found, "key", "left").select("own", done("packed", "places").alias("cut"))
    return out.select(*[F.col("cut")[c].alias(c) if c == text_column else F.col("own")[c].alias(c)
                        for c in docs.columns if c.lower() not in new], *[F.col("cut")[c].alias(c) for c in new])


def _pack(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compresses texts for the shuffle."""
    codec = pa.Codec("zstd", 1)
    for part in texts:
        yield pa.array([None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True)
                        for t in part.cast(pa.binary()).to_pylist()], pa.binary())


def _unpack(data: bytes | None) -> bytes:
    if data is None:
        return b""
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
