"""Byte-level BPE: encoding by replaying merges over a corpus, and decoding.

Texts are cut into pieces by the vocabulary's split pattern.  A task gathers the distinct
pieces of the rows that it reads and encodes them together: an inverted index leads from
each mergeable pair to the places where it occurs, and merges are applied in rank order,
each at all its places, changing only the neighbours of what was merged.  A piece is thus
encoded once however often it occurs, and texts are put together from the encoded pieces.
Ids equal those of encoding each piece by itself, lowest rank first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import slices

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces that a task remembers, for the texts still to come; beyond that it starts anew.
MAX_REMEMBERED = 300_000

_PART_CHARS = 1 << 20
# Bytes of text that are encoded together; their words and places are in memory at once.
_SLICE_BYTES = 1 << 20
_SPACES = re.compile(r"\s\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file (base64 token, space, rank per line) with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The ranks of a vocabulary's tokens, and of every pair of tokens that can merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in sorted(pairs)], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Tokens that can be part of a pair of a lower rank than their own.
        sides = np.concatenate([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.urgent = set(sides[np.tile(self.merged, 2) < sides].tolist())

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges to, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)


def replay_merges(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The ids of each piece (none empty), as little-endian unsigned 32-bit integers.

    All pieces stand in one row of places, one byte each at first.  ``index`` is the
    inverted index: for the rank of every pair that can merge, the places where such pairs
    begin.  The lowest rank is merged at all its places at once, from left to right where they
    overlap.  If the new token may bring up a pair of a lower rank, which then goes before the
    rest, only the first place in each piece is merged.
    """
    if not pieces:
        return []
    sizes = np.array([len(p) for p in pieces])
    n = int(sizes.sum())
    piece = np.repeat(np.arange(len(pieces)), sizes)
    last = np.cumsum(sizes) - 1
    # Place n stands for "none": before the first and after the last place of a piece.
    token = np.append(merges.bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[last] = before[last - sizes + 1] = n
    pair = np.full(n + 1, -1)
    alive = np.ones(n, bool)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(at: np.ndarray) -> None:
        """Looks up the pairs that begin at the given places and enters them in the index."""
        at = at[after[at] < n]
        ranks = merges.find(token[at], token[after[at]])
        pair[at] = ranks
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        at, ranks = at[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()] if len(at) else []
        for rank, begin, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
            if rank not in index:
                index[rank] = []
                heappush(queue, rank)
            index[rank].append(at[begin:end])

    note(np.arange(n))
    while queue:
        rank = heappop(queue)
        here = np.unique(np.concatenate(index.pop(rank)))
        here = here[pair[here] == rank]
        if rank in merges.urgent:
            again = np.zeros(len(here), bool)
            again[1:] = piece[here[1:]] == piece[here[:-1]]
            if again.any():
                index[rank] = [here[again]]
                heappush(queue, rank)
                here = here[~again]
        else:  # of places that overlap in a row, every other one
            at = np.arange(len(here))
            starts = np.ones(len(here), bool)
            starts[1:] = after[here[:-1]] != here[1:]
            here = here[(at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0]
        gone = after[here]
        token[here] = rank
        alive[gone] = False
        pair[here] = pair[gone] = -1
        after[here] = after[gone]
        before[after[gone]] = here
        left = before[here]
        note(np.concatenate([here, left[left < n]]))
    ids = token[:n][alive].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(piece[alive], minlength=len(pieces)))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that the split pattern never joins: it never crosses from a
    character that is no white space into one that is."""
    at = 0
    while len(text) - at > _PART_CHARS:
        cut = regex.compile(r"(?<=\S)\s").search(text, at + _PART_CHARS)
        if not cut:
            break
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:]


class Encoder:
    """Encodes texts with the merges and the split pattern of a vocabulary."""

    def __init__(self, merges: Merges, pattern: str = PATTERN):
        self.merges = merges
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _units(self, text: str) -> list[str]:
        """The text in parts that can be encoded apart: words with the space before them.

        The split pattern never joins a character that is no white space with white space
        after it.  A text with white space in runs is cut into its pieces instead.
        """
        if "\0" in text or _SPACES.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        units = [[u for part in _parts(text) for u in self._units(part)] for text in texts]
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        new = {u: self.split(u) for own in units for u in own if u not in known}
        pieces = list({p for own in new.values() for p in own if p not in known})
        data = [piece.encode("utf-8") for piece in pieces]
        whole = [self.merges.ranks.get(d) for d in data]  # a piece that is a token needs no merge
        merged = iter(replay_merges([d for d, w in zip(data, whole) if w is None], self.merges))
        for piece, rank in zip(pieces, whole):
            known[piece] = next(merged) if rank is None else rank.to_bytes(4, "little")
        for unit, own in new.items():
            known[unit] = b"".join([known[p] for p in own])
        return [b"".join([known[u] for u in own]) for own in units]


def encode(spark: SparkSession, text: Column | str, ranks: dict[bytes, int],
           pattern: str = PATTERN) -> Column:
    """The token ids of a text column, as an array of integers; null and empty texts have none.

    The vocabulary, whose size does not depend on the data, is sent to the executors once.
    """
    shared = spark.sparkContext.broadcast(Merges(ranks))

    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        for part in texts:
            rows = [row for few in slices(part, _SLICE_BYTES)
                    for row in encoder.encode([t or "" for t in few.to_pylist()])]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return F.arrow_udf(ids, "array<int>")(text)


def token_bytes(ids: pa.Array, tokens: Mapping[int, bytes]) -> Iterator[bytes]:
    """The bytes that each array of token ids stands for; null and no ids give no bytes."""
    for own in ids:
        yield b"".join(map(tokens.__getitem__, np.asarray(own.values).tolist() if own.is_valid else ()))


def decode(spark: SparkSession, ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for; null and no ids give no bytes."""
    shared = spark.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def data(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in arrays:
            yield pa.array(list(token_bytes(part, shared.value)), pa.binary())

    return F.arrow_udf(data, "binary")(ids)
