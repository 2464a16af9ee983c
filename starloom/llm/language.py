"""Language identification with a sparse multinomial logistic regression.

A text is described by its character n-grams, hashed into a fixed number of buckets and
weighted by TF-IDF: the n-gram's share of the text times the logarithm of how rare it is
among the learning texts.  The classifier is trained by follow-the-regularised-leader steps
with an elastic-net penalty, which leaves most weights at exactly zero.  A temperature,
fitted on rows that the training did not see, then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import slices, utf8

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (1, 2, 3)
# Labelled texts used for training at most; document frequencies cover all of them.
MAX_TRAINING_TEXTS = 4_000
UNKNOWN = "und"

_BLOCK = 1 << 18
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, 0 for what is no letter, and each text's bounds."""
    texts = pc.fill_null(pc.utf8_lower(texts), "")
    data, _ = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)])
    return np.where(_letters()[points], points, 0), bounds


def _grams(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of n-gram buckets with the index of the text that each lies in."""
    for at in range(0, len(points), _BLOCK):
        own = points[at: at + _BLOCK + len(LENGTHS) - 1].astype(np.uint64)
        size = min(_BLOCK, len(points) - at)
        own = np.concatenate([own, np.zeros(size + len(LENGTHS) - 1 - len(own), np.uint64)])
        place = np.arange(at, at + size)
        text = np.searchsorted(bounds, place, side="right") - 1
        room = bounds[text + 1] - place
        total, letter = np.zeros(size, np.uint64), np.zeros(size, bool)
        for n in LENGTHS:
            next_one = own[n - 1: n - 1 + size]
            total = total * _FACTORS[1] + (next_one + np.uint64(1)) * _FACTORS[0]
            if n < 3:
                letter = letter | (next_one > 0)
            held = np.flatnonzero(letter & (room >= n))
            hashed = (total[held] + np.uint64(n)) * _FACTORS[2]
            yield (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), text[held]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per language a bias and a weight (TF-IDF included) for each bucket."""

    languages: list[str]
    bias: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the probability of each language, and whether it has any letter."""
        points, bounds = _code_points(texts)
        sums, counts = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for buckets, text in _grams(points, bounds):
            if not len(text):
                continue
            low, n = text[0], text[-1] + 1 - text[0]
            counts[low: low + n] += np.bincount(text - low, minlength=n)
            for own, weight in zip(sums, self.weights):
                own[low: low + n] += np.bincount(text - low, weight[buckets], minlength=n)
        return _softmax(self.bias + (sums / np.maximum(counts, 1)).T), counts > 0


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True, initial=-np.inf))
    return x / x.sum(axis=1, keepdims=True)


def text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a partition's texts hold each bucket; bucket -1 counts the texts."""
    totals, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for part in slices(batch.column(0), 1 << 20):
            points, bounds = _code_points(part)
            texts += len(part)
            seen, now = np.zeros(BUCKETS, bool), 0
            for buckets, text in _by_text(_grams(points, bounds)):
                if text != now:
                    totals += seen
                    seen[:], now = False, text
                seen[buckets] = True
            totals += seen
    held = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)),
                                      pa.array(np.append(totals[held], texts))],
                                     ["bucket", "texts"])


def _by_text(grams):
    """Splits blocks of n-grams at the borders between texts; all of a text come in a row."""
    blocks = [[]]
    for n, block in enumerate(grams):
        blocks[-1].append(block)
        if n % len(LENGTHS) == len(LENGTHS) - 1:
            blocks.append([])
    for block in blocks:
        texts = np.unique(np.concatenate([np.empty(0, np.int64), *(t[[0, -1]] for _, t in block if len(t))]))
        for text in range(int(texts[0]), int(texts[-1]) + 1) if len(texts) else ():
            for buckets, t in block:
                a, b = np.searchsorted(t, [text, text + 1])
                if a < b:
                    yield buckets[a:b], text


def gram_shares(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's buckets with their shares of its n-grams, as one row of floats."""
    for part in texts:
        rows = []
        for i in range(len(part)):
            blocks = [b for b, _ in _grams(*_code_points(part.slice(i, 1)))]
            held, counts = np.unique(np.concatenate([np.empty(0, np.int64), *blocks]),
                                     return_counts=True)
            rows.append(np.stack([held, counts / max(1, counts.sum())]).astype(np.float32).tobytes())
        yield pa.array(rows, pa.binary())


def train(rows: list[np.ndarray], labels: list[str], idf: np.ndarray, epochs: int = 3,
          alpha: float = 1.0, beta: float = 0.01, l1: float = 2e-4, l2: float = 1e-4) -> LanguageModel:
    """Fits the classifier to rows of (buckets, shares) and their languages.

    Every fifth row is kept for the temperature.  With no rows the model has no language.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    target = np.eye(len(languages))[[languages.index(x) for x in labels]]
    held = [(r[0].astype(int), r[1] * idf[r[0].astype(int)]) for r in rows]
    kept = [i for i in range(len(rows)) if i % 5 == 4]
    used = [i for i in range(len(rows)) if i % 5 != 4]
    z, n = np.zeros((2, BUCKETS + 1, len(languages)))  # the last row is the bias

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - l1)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for i in used:
            at, x = np.append(held[i][0], BUCKETS), np.append(held[i][1], 1.0)[:, None]
            w = weights(at)
            g = x * (_softmax((x * w).sum(axis=0)[None])[0] - target[i])
            more = n[at] + g ** 2
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    w = weights(slice(None))
    bias, w = w[-1], w[:-1]
    scale = _inverse_temperature(
        np.array([bias + (x[:, None] * w[at]).sum(axis=0) for at, x in (held[i] for i in kept)]),
        target[kept])
    return LanguageModel(languages, bias * scale, np.ascontiguousarray((w * idf[:, None]).T) * scale)


def _inverse_temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The factor for the logits that makes the given rows likeliest."""
    factors = np.geomspace(0.1, 20, 60)
    if not len(logits):
        return 1.0
    loss = [-np.log((_softmax(logits * f) * target).sum(axis=1) + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])


def fit(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, text_column: str = "text",
        language_column: str = "lang") -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text and a language.

    Document frequencies are counted over all of them; the classifier is trained on an even
    sample of about ``max_texts`` rows.
    """
    docs = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = (docs.select("text").mapInArrow(text_frequencies, "bucket long, texts long")
              .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
              .set_index("bucket")["texts"])
    total = int(counts.get(-1, 0))
    idf = np.log((1 + total) / (1 + counts.reindex(range(BUCKETS), fill_value=0).to_numpy())) + 0.1
    even = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_003)) / 1_000_003
    sample = (docs.where(even < max_texts / max(1, total)).limit(2 * max_texts)
              .select("lang", F.arrow_udf(gram_shares, "binary")("text").alias("grams"))
              .toPandas().sort_values(["grams", "lang"]))
    order = np.random.default_rng(5).permutation(len(sample))
    rows = [np.frombuffer(sample["grams"].iloc[i], np.float32).reshape(2, -1) for i in order]
    return train(rows, [sample["lang"].iloc[i] for i in order], idf)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the likeliest language (``lang``) and its probability (``score``).

    Null texts, and those without any letter, are ``und`` with score 0.
    """
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            names, scores = [], []
            for few in slices(part, 1 << 20):
                chances, lettered = model.probabilities(few)
                known = lettered & (len(model.languages) > 0)
                best = chances.argmax(axis=1) if len(model.languages) else np.zeros(len(few), int)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += [float(c[b]) if k else 0.0 for c, b, k in zip(chances, best, known)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)
