"""MinHash near-duplicates: sets of word shingles, banded by their smallest and largest hashes.

Each permutation of the hashes gives two values of a set's signature, the smallest and the
largest, so half as many permutations are worked out.  A band is made of the values of some
permutations; sets that agree in a band may be alike, and links are confirmed on the full sets.

Equal sets are handled once.  Within a band's bucket, sets are compared with the smallest id
there and never all with all.  That leaves buckets whose sets are not all connected by then; only
there are sets of different groups compared.  Large buckets of this kind hold texts that share a
passage, or edited copies of one text, and most of their pairs are not alike.  Their sets are joined by
their rarest shingles instead: alike sets share so many that they have one of the rarest in common.
No alike pair is left out, and texts that differ by words of their own never meet.

Before texts are fetched to confirm a link, one bit of each value of the two signatures is compared.
Sets that are alike differ in few of these bits, so most pairs that only share a band end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.words import hash_words, lower_case, mix, shingles_by_text, slices

SHINGLE_WORDS = 3
MIN_PERCENT = 85
# Sets with a similarity of 0.85 share one of the bands in all but one of 100,000 cases.
BANDS = 36
BAND_PERMUTATIONS = 4
SMALL_BUCKET = 16  # sets; only up to here are those of different groups all compared
# Alike sets are taken for different by their signatures' bits in less than one of ten million cases.
MISSED_BY_BITS = 1e-7

BIT_WORDS = -(-2 * BANDS * BAND_PERMUTATIONS // 64)

_FACTORS = mix(np.arange(1, BANDS * BAND_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A text with fewer words than a shingle, but one at least, has one shingle: all of it.
    """
    hashes, first = shingles_by_text(*hash_words(texts), shingle_words)
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]


def max_differing_bits(min_percent: int) -> int:
    """In how many bits the signatures of two sets with the similarity may differ.

    A bit differs if the value does, in half the cases.  The bound is Chernoff's for as many
    independent bits as a signature has values.
    """
    n, p = 2 * len(_FACTORS), (1 - min_percent / 100) / 2
    for differing in range(int(n * p) + 1, n):
        q = differing / n
        if p == 0 or n * (q * log(q / p) + (1 - q) * log((1 - q) / (1 - p))) > -log(MISSED_BY_BITS):
            return differing
    return n


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row per set (none empty): a hash of each band of its signature, and a bit of each value."""
    if not sets:
        return np.empty((0, BANDS), np.uint64), np.empty((0, BIT_WORDS), np.uint64)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    keys = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(sets), 1))
    bits = np.zeros((len(sets), BIT_WORDS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        permuted = hashes * factor
        band = keys[:, i // BAND_PERMUTATIONS]
        for side, end in enumerate((np.minimum, np.maximum)):
            values = end.reduceat(permuted, begins)
            band[:] = mix(band + values)
            word, place = divmod(2 * i + side, 64)
            bits[:, word] |= mix(values) >> np.uint64(63) << np.uint64(place)
    return keys, bits


def _per_text(rows: list[np.ndarray], present: np.ndarray) -> pa.Array:
    """A list for each text: the next of the rows, or nothing where none is present."""
    rows = np.concatenate(rows)
    ends = np.concatenate([[0], np.cumsum(present)]) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.view(np.int64).ravel()))


def _signature(shingle_words: int):
    def signed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            sizes, digests, found = [], [], [signatures([])]
            for few in slices(lower_case(part)):
                sets = shingle_sets(few, shingle_words)
                sizes += map(len, sets)
                digests += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                found.append(signatures([s for s in sets if len(s)]))
            present = np.array(sizes, np.int64) > 0
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *[_per_text(rows, present) for rows in zip(*found)]],
                ["n_shingles", "digest", "bands", "bits"])
    return F.arrow_udf(signed, "n_shingles long, digest binary, bands array<long>, bits array<long>")


def _may_be_alike(a: str, b: str, min_percent: int) -> Column:
    """Whether two columns of signature bits differ in no more places than alike sets do."""
    differing = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BIT_WORDS))
    return differing <= max_differing_bits(min_percent)


def alike(a: Column | str, b: Column | str, min_percent: int, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Whether the shingle sets of two texts have the similarity, compared in whole numbers."""
    def compared(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in pairs:
            texts = pc.dictionary_encode(pa.concat_arrays([lower_case(side) for side in pair]))
            sets = [s for few in slices(texts.dictionary) for s in shingle_sets(few, shingle_words)]
            left, right = np.split(texts.indices.to_numpy(), 2)
            out = []
            for i, j in zip(left.tolist(), right.tolist()):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                out.append(100 * shared >= min_percent * (len(sets[i]) + len(sets[j]) - shared))
            yield pa.array(out, pa.bool_())
    return F.arrow_udf(compared, "boolean")(a, b)


def _grouped(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one group, with their ``root`` and the bucket's ``size``."""
    own = (members.join(roots, F.col("id") == F.col("node"), "left")
           .select(*members.columns, F.coalesce("root", "id").alias("root")))
    several = (own.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
               .where("low < high").select("bucket", "size"))
    return own.join(several, "bucket")


def _shingles(shingle_words: int):
    def listed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            sets = [s for few in slices(lower_case(part)) for s in shingle_sets(few, shingle_words)]
            ends = np.cumsum([0, *map(len, sets)])
            hashes = np.concatenate([np.empty(0, np.uint64), *sets])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
    return F.arrow_udf(listed, "array<long>")


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The text of each of the ids."""
    return docs.join(ids.distinct(), "id").groupBy("id").agg(F.max("text").alias("text"))


def _by_rare_shingles(sets: DataFrame, docs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Pairs of sets of different groups that may be alike by the places of a shingle they share.

    All sets order their shingles in the same way, the rarest first.  What two sets share cannot be more
    than what either has from the first shared one on (``rest``), so that one stands near the beginning of both.
    """
    every, both = Window.partitionBy("shingle"), 100 + min_percent
    shared = (_texts(docs, sets.select("id")).select("id", _shingles(shingle_words)("text").alias("own"))
              .select("id", F.size("own").cast("long").alias("n"), F.explode("own").alias("shingle"))
              .withColumn("uses", F.count("*").over(every)).where("uses > 1"))
    # Shingles of one set alone come first in it and are never shared, so they need no place.
    placed = (shared.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("own"))
              .where(f"100 * size(own) >= {min_percent} * n").join(sets, "id")
              .select("id", "n", "root", F.size("own").alias("size"), F.posexplode("own").alias("place", "one"))
              .select("id", "n", "root", "one.shingle", (F.col("size") - F.col("place")).cast("long").alias("rest"))
              .where(f"100 * rest >= {min_percent} * n"))
    smaller = f"{both} * rest >= {2 * min_percent} * n"  # holds for the smaller set of an alike pair
    placed = (placed.withColumn("least", F.min(F.when(F.expr(smaller), F.col("n"))).over(every))
              .where(f"{both} * rest >= {min_percent} * (n + least)")
              .withColumn("low", F.min("root").over(every)).withColumn("high", F.max("root").over(every))
              .where("low < high").select("shingle", "id", "n", "root", "rest"))
    other = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "root", "rest")])
    return (placed.where(smaller).join(other, "shingle")
            .where("root <> other_root and (n < other_n or n = other_n and id < other_id)")
            .where(f"100 * n >= {min_percent} * other_n and {both} * least(rest, other_rest) >= {min_percent} * (n + other_n)")
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")))


def _left_pairs(members: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame, min_percent: int,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs (``a`` < ``b``) of sets that may be alike and share a bucket, but are in different groups so far."""
    open_ = _grouped(members, roots).checkpoint()
    # Bits are looked up once for each set, however many buckets it is in.
    small = (open_.where(f"size <= {SMALL_BUCKET}").groupBy("id", "n", "root").agg(F.collect_list("bucket").alias("buckets"))
             .join(classes.select("id", "bits"), "id").select("id", "n", "root", "bits", F.explode("buckets").alias("bucket")))
    other = small.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "root", "bits")])
    found = (small.join(other, "bucket").where("id < other_id and root <> other_root")
             .where(f"100 * least(n, other_n) >= {min_percent} * greatest(n, other_n)")
             .where(_may_be_alike("bits", "other_bits", min_percent))
             .select(F.col("id").alias("a"), F.col("other_id").alias("b")))
    large = open_.where(f"size > {SMALL_BUCKET}").select("id", "root").distinct()
    return found.union(_by_rare_shingles(large, docs, min_percent, shingle_words)).distinct()


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the shingles they share are at least ``min_percent`` of all
    that either has.  ``component_id`` is the smallest id reachable over links, and the document
    with that id is ``kept``.  A document without words is linked with nothing.  So is one with
    a null id: its ``component_id`` is null, and it is kept.  Rows that share an id are one document
    if their texts are equal; otherwise each may be linked, and both rows say what became of it.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = docs.select("id", _signature(shingle_words)("text").alias("own")).select("id", "own.*").checkpoint()
    classes = (prints.where("id is not null and n_shingles > 0").groupBy("digest")
               .agg(F.min(F.struct("id", "n_shingles", "bands", "bits")).alias("own"))
               .select("digest", "own.id", F.col("own.n_shingles").alias("n"), "own.bands", "own.bits"))
    rows = classes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("size")).where("size > 1")
    members = rows.join(shared.select("bucket", "least"), "bucket").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
                .join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
                .where(alike("a_text", "b_text", min_percent, shingle_words)).select("a", "b"))

    sides = [classes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")) for side in "ab"]
    first = (members.where("least < id").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
             .join(sides[0], "a").join(sides[1], "b")
             .where(f"100 * least(n_a, n_b) >= {min_percent} * greatest(n_a, n_b)")
             .where(_may_be_alike("bits_a", "bits_b", min_percent)).select("a", "b").distinct().checkpoint())
    links = linked(first).checkpoint()
    roots = connected_components(links)
    rest = _left_pairs(members.drop("least"), roots, classes, docs, min_percent, shingle_words).join(first, ["a", "b"], "left_anti")
    more = linked(rest).checkpoint()
    if not more.isEmpty():
        roots = connected_components(links.union(more))
    components = (classes.join(roots, F.col("id") == F.col("node"), "left")
                  .select("digest", F.coalesce("root", "id").alias("component_id")))
    return (prints.join(components, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
