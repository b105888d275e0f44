"""Text quality: logistic regression on hashed word n-grams.

Words and runs of punctuation marks are tokens; single tokens and pairs are
hashed to ``2 ** BITS`` coordinates.  The model learns from labelled texts by
follow-the-regularised-leader updates and scores a text by one sparse dot
product of its normalised n-gram counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.ftrl import Ftrl, fit_shards
from vitrina.llm.words import SPACED_AND_MARKS, WordHasher, parts, text_bytes, word_ngrams

BITS = 18


def _features(hasher: WordHasher, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(coordinates, values) of each text: distinct n-grams and their counts, scaled to length one."""
    hashes, _, bounds = hasher(*text_bytes(texts))
    pairs, pair_bounds = word_ngrams(hashes, bounds, 2)
    shift = np.uint64(64 - BITS)
    ones, twos = (hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)
    out = []
    for row in range(len(texts)):
        at, counts = np.unique(np.concatenate([ones[bounds[row]:bounds[row + 1]],
                                               twos[pair_bounds[row]:pair_bounds[row + 1]]]), return_counts=True)
        counts = np.sqrt(counts)
        out.append((at, counts / max(np.sqrt((counts * counts).sum()), 1.0)))
    return out


def train_quality(sample: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights (the last one is the intercept) learnt from ``sample`` (key, text, label 0 or 1, shard).

    Without any labelled row every text later scores 0.5.
    """

    def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        hasher = WordHasher(SPACED_AND_MARKS)
        rows = [row for part in parts(texts) for row in _features(hasher, part)]
        model = Ftrl((1 << BITS) + 1, alpha=1.0, l1=0.3, l2=0.1)
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for row in order.permutation(len(rows)):
                at, values = rows[row]
                at, values = np.append(at, 1 << BITS), np.append(values, 1.0)
                weights = model.weights(at)
                miss = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - labels[row]
                model.learn(at, weights, miss * values)
        return model.weights()

    weights = fit_shards(sample, fit)
    return weights if len(weights) else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good, 0 to 1; null and empty texts get the intercept's."""
    state = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher = state.setdefault("hasher", WordHasher(SPACED_AND_MARKS))
        out = [weights[at] @ values for part in parts(texts) for at, values in _features(hasher, part)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float) + weights[-1], -30, 30))))

    return score(text.cast("binary"))
