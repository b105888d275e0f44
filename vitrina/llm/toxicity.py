"""Toxicity of documents and the sentences that cause it, learnt from document labels only.

Multiple-instance learning: every sentence has a probability of its own from
hashed words, their beginnings and word pairs, and a document is toxic unless all its sentences
are harmless (noisy-or).  The gradient of a document's error reaches each
sentence in proportion to its share of the blame, so the model finds the
offending sentences without ever seeing a sentence label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.ftrl import Ftrl, fit_shards
from vitrina.llm.words import SPACED_AND_MARKS, WordHasher, parts, text_bytes, word_ngrams

BITS = 20

#: Bytes at a word's beginning that are features of their own, for inflected words.
STEMS = (4, 6)

#: A sentence starts out as toxic with this log-odds: hardly.
PRIOR = -5.0

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


class _Sentences:
    """The features of a batch of texts, by sentence."""

    def __init__(self, hasher: WordHasher, texts: pa.Array):
        data, offsets = text_bytes(texts)
        hashes, starts, bounds = hasher(data, offsets)
        # A sentence begins at a row's first byte and after each end mark.
        begins = np.zeros(len(data) + 1, bool)
        begins[1:] = _ENDS[data]
        begins[offsets] = True
        of_word = np.cumsum(begins[:-1], dtype=np.int64)[starts] if len(starts) else starts
        pairs, pair_bounds = word_ngrams(hashes, bounds, 2)
        leads = np.ones(len(hashes), bool)  # words with a next word in their row
        leads[bounds[1:][np.diff(bounds) > 0] - 1] = False
        shift = np.uint64(64 - BITS)
        #: Coordinate and sentence of each feature: words, their beginnings, then pairs.
        self.at = np.concatenate([hashes >> shift, *(hasher.stem_hashes >> shift), pairs >> shift]).astype(np.int64)
        names, word_sentence = np.unique(of_word, return_inverse=True)
        kinds = 1 + len(hasher.stems)
        self.sentence = np.concatenate([word_sentence] * kinds + [word_sentence[leads]])
        self.count = len(names)
        first_byte = np.flatnonzero(begins)
        self.spans = np.stack([first_byte[names - 1], np.append(first_byte, len(data))[names]]) \
            if self.count else np.zeros((2, 0), np.int64)
        #: Row i has the features group[i]:group[i + 1] of each group and the sentences rows[i]:rows[i + 1].
        self.groups = [bounds + k * len(hashes) for k in range(kinds)] + [pair_bounds + kinds * len(hashes)]
        self.rows = np.searchsorted(self.spans[0], offsets)
        self.data, self.offsets = data, offsets

    def row(self, row: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Coordinates and sentence numbers of one row's features, and its number of sentences."""
        own = np.concatenate([np.arange(group[row], group[row + 1]) for group in self.groups])
        return self.at[own].astype(np.int32), (self.sentence[own] - self.rows[row]).astype(np.int32), int(self.rows[row + 1] - self.rows[row])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sentences(texts: pa.Array, labels: np.ndarray, epochs: int, alpha: float = 2.0, l1: float = 2.0,
                  l2: float = 0.001, least: int = 5) -> np.ndarray:
    """Weights of one shard of labelled documents; features in fewer than ``least`` of them get none."""
    hasher = WordHasher(SPACED_AND_MARKS, STEMS)
    model = Ftrl((1 << BITS) + 1, alpha=alpha, l1=l1, l2=l2)
    found = []
    for part in parts(texts):
        batch = _Sentences(hasher, part)
        found += [batch.row(row) for row in range(len(part))]
    documents = np.zeros(1 << BITS, np.int32)
    for at, _, _ in found:
        documents[np.unique(at)] += 1
    rows = []
    for at, sentence, count in found:
        known = documents[at] >= least
        at, sentence = at[known], sentence[known]
        distinct, inverse = np.unique(at, return_inverse=True)
        rows.append((np.append(distinct, 1 << BITS), inverse, sentence, count))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, inverse, sentence, count = rows[row]
            if not count:
                continue
            weights = model.weights(at)
            own = _sigmoid(np.bincount(sentence, weights[inverse], count) + weights[-1] + PRIOR)
            harmless = np.exp(np.log1p(-own).sum())
            blame = -own * harmless / max(1 - harmless, 1e-9) if labels[row] else own
            gradient = np.bincount(inverse, blame[sentence], len(at))
            gradient[-1] = blame.sum()
            model.learn(at, weights, gradient)
    return model.weights()


def train_toxicity(sample: DataFrame, epochs: int = 8) -> np.ndarray:
    """Weights (the last one is the intercept) learnt from ``sample`` (key, text, label 0 or 1, shard).

    Without any labelled row no text later scores above its number of
    sentences times the prior.
    """
    weights = fit_shards(sample, lambda texts, labels: fit_sentences(texts, labels, epochs))
    return weights if len(weights) else np.zeros((1 << BITS) + 1, np.float32)


def toxicity(text: Column, weights: np.ndarray, worst: float = 0.5) -> Column:
    """struct(score, sentences): a text's toxicity, 0 to 1, and its offending sentences.

    ``sentences`` has (start, end, score) of every sentence that scores
    ``worst`` or more by itself; ``start`` and ``end`` count characters.  Null
    and blank texts have no sentences and score 0.
    """
    state = {}
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def judged(texts: pa.Array) -> pa.Array:
        batch = _Sentences(state.setdefault("hasher", WordHasher(SPACED_AND_MARKS, STEMS)), texts)
        own = _sigmoid(np.bincount(batch.sentence, weights[batch.at], batch.count) + weights[-1] + PRIOR)
        harmless = np.zeros(batch.count + 1)
        np.cumsum(np.log1p(-own), out=harmless[1:])
        scores = np.clip(-np.expm1(harmless[batch.rows[1:]] - harmless[batch.rows[:-1]]), 0, 1)
        found = [[] for _ in range(len(texts))]
        bad = np.flatnonzero(own >= worst)
        for sentence, row in zip(bad, np.searchsorted(batch.rows, bad, "right") - 1):
            start, end = batch.spans[:, sentence]
            before = batch.data[batch.offsets[row]:start]
            within = batch.data[start:end]
            first = int(((before & 0xC0) != 0x80).sum())
            found[row].append({"start": first, "end": first + int(((within & 0xC0) != 0x80).sum()),
                               "score": float(own[sentence])})
        return pa.StructArray.from_arrays([pa.array(scores + 0.0), pa.array(found, pa.list_(span))],
                                          ["score", "sentences"])

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([judged(part) for part in parts(texts)] or [judged(texts)])

    return score(text.cast("binary"))
