"""SimHash near-duplicates: fingerprints joined with themselves through a binary trie.

Two fingerprints are alike if few of their 64 bits differ.  The distinct fingerprints form a
binary trie; the join walks pairs of its nodes together, adds up the bits in which their
paths differ and leaves a pair as soon as it is over its budget.

The 64 bits are read as five blocks, from each block in turn as the first.  If two
fingerprints differ in at most four bits, then from one of the starts their first k blocks
differ in fewer than k bits, whatever k.  So the walk from each start allows no difference in
its first block, one in two blocks, and so on: no link is missed, few pairs are followed, and
the first block is the key by which the work is dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components

SHINGLE_WORDS = 4
SEED = 42
_FRONTIER = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: the bits set in over half of its shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space.  Fewer words than a shingle
    holds are one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    begins = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(last), 1 << 14):
        data = b"".join([digest(joined[a:b], SEED)
                         for a, b in zip(begins[i: i + (1 << 14)], last[i: i + (1 << 14)])])
        ones += np.unpackbits(np.frombuffer(data, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text column, as a (signed) long."""
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            own = np.array([fingerprint_of(t.as_py(), shingle_words) for t in part], np.uint64)
            yield pa.array(own.view(np.int64))

    return F.arrow_udf(prints, "long")(text)


def trie_join(values: np.ndarray, max_bits: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` (ascending, distinct) that differ in few bits.

    ``values`` are read from the top bit.  Nodes are ranges of positions; the walk starts at
    the nodes one block deep.  Pairs of single values are compared at once.
    """
    if len(values) < 2:
        return
    top = values >> np.uint64(64 - block)
    cuts = np.concatenate([[0], np.flatnonzero(top[1:] != top[:-1]) + 1, [len(values)]])
    start = np.stack([cuts[:-1], cuts[1:], cuts[:-1], cuts[1:], np.zeros(len(cuts) - 1, int)])
    stack = [(block, start[:, cuts[1:] - cuts[:-1] > 1])]
    while stack:
        depth, (a, b, c, d, bits) = stack.pop()
        single = (b - a == 1) & (d - c == 1)
        i, j = a[single], c[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        yield i[near], j[near]
        a, b, c, d, bits = (x[~single] for x in (a, b, c, d, bits))
        if not len(a) or depth == 64:
            continue
        here = np.uint64(1 << (63 - depth))
        ones = np.concatenate([[0], np.cumsum((values & here) > 0)])
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # where the one-branches begin
        same = a == c
        children = np.concatenate([
            np.stack([a, m, c, n, bits]), np.stack([m, b, n, d, bits]),
            np.stack([a, m, n, d, bits + 1]),
            np.stack([m, b, c, n, bits + 1])[:, ~same]], axis=1)
        a, b, c, d, bits = children
        budget = min(max_bits, -(-(depth + 1) // block) - 1)
        kept = children[:, (a < b) & (c < d) & (bits <= budget) & ~((a == c) & (b - a == 1))]
        stack += [(depth + 1, kept[:, k: k + _FRONTIER]) for k in range(0, kept.shape[1], _FRONTIER)]


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the groups of positions ``i`` and ``j``; ``root`` leads to smaller positions."""
    while len(i):
        i, j = root[i], root[j]
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while (root[root] != root).any():
            root[:] = root[root]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column of distinct fingerprints.  Within a task, a group of linked
    fingerprints gives one edge per member, not one per pair.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    starts = F.explode(F.array(*[F.lit(width * k) for k in range(blocks)])).alias("shift")
    turned = prints.select(F.col(prints.columns[0]).alias("value"), starts).select("value", "shift", F.expr(
        f"shiftrightunsigned(shiftleft(value, shift) | "
        f"if(shift = 0, 0L, shiftrightunsigned(value, 64 - shift)), {64 - width})").alias("first"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["value"].to_numpy(), b["shift"].to_numpy()) for b in batches]
        if not parts:
            return
        values, shifts = map(np.concatenate, zip(*parts))
        for shift in np.unique(shifts):
            own = values[shifts == shift].view(np.uint64)
            s = np.uint64(shift)
            if shift:
                own = own << s | own >> (np.uint64(64) - s)
            own = np.sort(own)
            root = np.arange(len(own))
            for i, j in trie_join(own, max_bits, width):
                _merge(root, i, j)
            found = np.flatnonzero(root != np.arange(len(own)))
            if shift:
                own = own >> s | own << (np.uint64(64) - s)
            yield pa.RecordBatch.from_arrays([pa.array(own[found].view(np.int64)),
                                              pa.array(own[root[found]].view(np.int64))], ["a", "b"])

    return turned.repartition("shift", "first").select("value", "shift").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints are joined
    once, whatever the number of copies.
    """
    prints = docs.select(id_column, simhash(text_column, shingle_words).alias("fingerprint")).checkpoint()
    roots = connected_components(links(prints.select("fingerprint").distinct(), max_bits))
    # Groups are told apart by a fingerprint; those without links are their own.
    classes = (prints.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
               .join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(id_column, "fingerprint", "component_id"))
