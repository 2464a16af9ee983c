"""Hashes of words and word shingles, computed for whole Arrow arrays at once.

A text column reaches a task as one buffer of UTF-8 bytes.  The functions here find
the words of all its texts and hash them with a few NumPy passes over that buffer, so
the cost per word is nanoseconds and no Python object is made per word.

A word's hash is a polynomial in its bytes, taken from running sums of the buffer, and
depends on nothing but the word.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that end a word: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


def slices(texts: pa.Array, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``max_bytes`` each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to


def lower_case(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case.  To be called on whole arrays, before they are sliced."""
    return pc.ascii_lower(texts.cast(pa.large_string()))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends in them; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE):
    """Start and end of every word, and the index of each text's first word.

    The last array has one entry more than there are texts, as ``offsets`` has.
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        s, e = starts[at:to] - base, ends[at:to] - base
        size = int(e[-1])
        up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base: base + size]] * up[:size], out=sums[1:])
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the index of each text's first word."""
    data, offsets = utf8(texts)
    starts, ends, first = find_words(data, offsets, separators)
    return hash_spans(data, starts, ends), first


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive entries of ``words``."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += words[i: i + n]
    return mix(out)


def shingles_by_text(words: np.ndarray, first: np.ndarray, length: int):
    """Hashes of all shingles that lie within one text, and each text's first shingle.

    A text of fewer than ``length`` words, but one at least, has one shingle: all of it.
    """
    counts = np.diff(first)
    own = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(own)])
    text = np.repeat(np.arange(len(counts)), own)
    at = first[text] + np.arange(begin[-1]) - begin[text]
    every = np.concatenate([hash_shingles(words, length), np.zeros(length, np.uint64)])
    out = every[at]
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        out[begin[i]] = hash_shingles(words[first[i]: first[i + 1]], int(counts[i]))[0]
    return out, begin
