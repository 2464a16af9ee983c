"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its distinct lower-case terms: its words and the stems that begin them,
so that an inflected insult is known by its stem.  The machine gives each term a weight
and a short vector; the score adds the weights and, for every pair of terms in the text,
the product of their vectors.  Pairs let it learn that an insult beside the mention of a
group is worse than either alone, which weights by themselves cannot express.

Terms are 64-bit hashes, so no vocabulary is built and collisions do not matter.  The
model keeps only the terms that its sparse penalty leaves standing and is small enough to
travel with each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import PUNCTUATION, find_words, hash_spans, slices, utf8

# Labelled texts used for training at most; more add nothing to a model of this size.
MAX_TRAINING_TEXTS = 5_000
# Bytes at the start of a word that stand for its stem.
STEM_BYTES = (4, 5, 6)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the terms of every text, with repeats, and each text's first term."""
    data, offsets = utf8(pc.utf8_lower(texts))
    starts, ends, first = find_words(data, offsets, PUNCTUATION)
    kinds = [hash_spans(data, starts, ends)]
    for n in STEM_BYTES:
        kinds.append(hash_spans(data, starts, np.minimum(ends, starts + n)) ^ np.uint64(n))
    return np.stack(kinds, axis=1).ravel(), first * len(kinds)


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, and per term (hashes in ascending order) its weight and its vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability, 0 to 1, that each text is toxic; null texts count as empty."""
        return np.concatenate([np.empty(0), *(self._scores(part) for part in slices(texts))])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words, first = hash_terms(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        seen = np.zeros(1 << 20, bool)
        seen[self.terms >> np.uint64(44)] = True
        maybe = np.flatnonzero(seen[words >> np.uint64(44)])
        at = np.searchsorted(self.terms, words[maybe])
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == words[maybe[known]]
        pairs = np.unique(text[maybe[known]] * len(self.terms) + at[known])
        text, at = np.divmod(pairs, max(1, len(self.terms)))
        linear, both, own = _sums(self, at, text, len(texts))
        return _sigmoid(self.bias + linear + 0.5 * (both ** 2 - own).sum(axis=1))


def _sums(model, at, text, n):
    """Per text: the sum of weights, of vectors, and of squared vectors."""
    add = lambda x: np.bincount(text, x, minlength=n)
    v = model.vectors[at]
    both = np.stack([add(c) for c in v.T], axis=1)
    own = np.stack([add(c) for c in (v ** 2).T], axis=1)
    return add(model.weights[at]), both, own


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(term_sets: list[np.ndarray], toxic: np.ndarray, factors: int = 4, epochs: int = 12,
          rate: float = 0.2, sparsity: float = 1e-4, batch: int = 128,
          seed: int = 7) -> FactorizationMachine:
    """Fits the machine to sets of term hashes and their labels (1: toxic).

    Adaptive gradient steps on the logistic loss; after each, weights shrink towards zero by
    ``sparsity`` and stay at zero if they cannot keep up, and vectors shrink with them.
    Terms whose spread over the two classes may be chance are left out (``_telling``), so a
    text of thousands of ordinary words scores like a short one.  With one class of label
    only, or none, the model returns the share of toxic labels for every text.
    """
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    sizes = np.array([len(t) for t in term_sets], int)
    terms, at = np.unique(np.concatenate([np.empty(0, np.uint64), *term_sets]), return_inverse=True)
    kept = _telling(at, np.repeat(toxic, sizes), toxic, len(terms))
    number = np.cumsum(kept) - 1
    use = kept[at]
    first = np.concatenate([[0], np.cumsum(use)])[np.concatenate([[0], np.cumsum(sizes)])]
    at = number[at[use]]
    n = int(kept.sum())
    rng = np.random.default_rng(seed)
    w, v = np.zeros(n), rng.normal(0, 0.01, (n, factors))
    w_sum, v_sum, bias_sum = np.full(n, 1e-2), np.full((n, factors), 1e-2), 1e-2
    for _ in range(epochs if n else 0):
        order = rng.permutation(len(toxic))
        for i in range(0, len(order), batch):
            rows = order[i: i + batch]
            counts = first[rows + 1] - first[rows]
            text = np.repeat(np.arange(len(rows)), counts)
            begin = np.repeat(first[rows] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
            a = at[begin + np.arange(len(text))]
            model = FactorizationMachine(bias, terms, w, v)
            linear, both, own = _sums(model, a, text, len(rows))
            off = _sigmoid(bias + linear + 0.5 * (both ** 2 - own).sum(axis=1)) - toxic[rows]
            off /= len(rows)
            touched, a = np.unique(a, return_inverse=True)
            g = np.bincount(a, off[text], minlength=len(touched))
            gv = np.stack([np.bincount(a, off[text] * b[text], minlength=len(touched))
                           for b in both.T], axis=1) - v[touched] * g[:, None]
            w_sum[touched] += g ** 2
            v_sum[touched] += gv ** 2
            step = rate / np.sqrt(w_sum[touched])
            moved = w[touched] - step * g
            w[touched] = np.sign(moved) * np.maximum(0, np.abs(moved) - step * sparsity)
            step = rate / np.sqrt(v_sum[touched])
            v[touched] = (v[touched] - step * gv) / (1 + step * sparsity)
            bias_sum += off.sum() ** 2
            bias -= rate / np.sqrt(bias_sum) * off.sum()
    alive = w != 0
    return FactorizationMachine(float(bias), terms[kept][alive], w[alive], v[alive])


def _telling(at: np.ndarray, label: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` terms occur in one class more than chance allows.

    A likelihood-ratio test of each term's share of toxic texts against the overall share;
    its bar rises with the number of terms tested, so about one in ``n`` passes by luck.
    """
    texts, hits = np.bincount(at, minlength=n), np.bincount(at, label, minlength=n)
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return np.zeros(n, bool)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.nan_to_num(hits * np.log(hits / (texts * share)))
                 + np.nan_to_num((texts - hits) * np.log((texts - hits) / (texts * (1 - share)))))
    return 2 * ratio > 2 * np.log(max(n, 2))


def term_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct term hashes of each text, as little-endian bytes."""
    for part in texts:
        terms, first = hash_terms(part)
        yield pa.array([np.unique(terms[a:b]).tobytes() for a, b in zip(first, first[1:])],
                       pa.binary())


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS,
        id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> FactorizationMachine:
    """Trains on the labelled texts of ``docs``, or an even sample of ``max_texts`` of them.

    ``labels`` has the id and the label (0 or 1); rows with nulls are left out.  Only the
    sampled labels, whose number is bounded, are broadcast, so no text is shuffled.
    """
    labels = labels.select(F.col(id_column).alias("labelled_id"),
                           F.col(label_column).cast("double").alias("label")).dropna()
    share = max_texts / max(1, labels.count())
    if share < 1:
        even = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_003)) / 1_000_003
        labels = labels.where(even < share).limit(2 * max_texts)
    sets = F.arrow_udf(term_sets, "binary")
    sample = (docs.select(F.col(id_column).alias("own_id"), F.col(text_column).alias("text"))
              .join(F.broadcast(labels), F.col("own_id") == F.col("labelled_id"))
              .select("own_id", "label", sets("text").alias("terms")).toArrow()
              .sort_by([("own_id", "ascending"), ("terms", "ascending")]))
    return train([np.frombuffer(t, np.uint64) for t in sample["terms"].to_pylist()],
                 sample["label"].to_numpy())


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """The toxicity of a text column, 0 to 1; null and empty texts get the model's bias."""
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(model.scores(part))

    return F.arrow_udf(scores, "double")(text)
