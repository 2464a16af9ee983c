"""Document fingerprints: the hashes of all word shingles.

A fingerprint's size follows the text, so a short passage can be found in a text a thousand
times as long, and short texts are compared as exactly as long ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.words import hash_words, shingles_by_text, slices

SHINGLE_WORDS = 5


def sketch(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null and empty texts have the empty fingerprint.

    Hashes are written in ascending order, 48 bits in eight characters each.
    """
    out = []
    for part in slices(texts):
        hashes, first = shingles_by_text(*hash_words(part), SHINGLE_WORDS)
        for a, b in zip(first, first[1:]):
            values = np.unique(hashes[a:b] >> np.uint64(16))
            data = values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
            out.append(base64.b64encode(data.tobytes()).decode())
    return out


def _hashes(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def likeness_of(a: str | None, b: str | None) -> float:
    """The share of the smaller fingerprint that the larger one contains, 0 to 1."""
    a, b = a or "", b or ""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    a, b = _hashes(a), _hashes(b)
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def compare(text: Column | str, *others: Column | str) -> Column:
    """Fingerprints of several texts (``fingerprints``) and the likeness of the first to each of
    the others (``likeness``), made in one pass so that a task needs one Python process."""
    def made(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts in columns:
            prints = [sketch(part) for part in texts]
            rows = [{"fingerprints": own, "likeness": [likeness_of(own[0], other) for other in own[1:]]}
                    for own in zip(*prints)]
            yield pa.array(rows, pa.struct([("fingerprints", pa.list_(pa.string())),
                                            ("likeness", pa.list_(pa.float64()))]))

    return F.arrow_udf(made, "fingerprints array<string>, likeness array<double>")(text, *others)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; equal texts have equal fingerprints."""
    def sketches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(sketch(part), pa.string())

    return F.arrow_udf(sketches, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The containment of the smaller of two fingerprinted texts in the larger."""
    def shares(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in pairs:
            yield pa.array(map(likeness_of, left.to_pylist(), right.to_pylist()), pa.float64())

    return F.arrow_udf(shares, "double")(a, b)
