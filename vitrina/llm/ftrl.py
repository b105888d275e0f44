"""Follow-the-regularised-leader updates for sparse linear text models, trained in shards."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import bound_batches


class Ftrl:
    """Per-coordinate FTRL-proximal learner; coordinates without enough evidence stay at zero."""

    def __init__(self, size: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take one step; ``at`` has distinct coordinates whose current weights are ``weights``."""
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = grown


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    most_rows: int, rows_each: int = 5000) -> DataFrame:
    """(key, text, label, shard) of at most ``most_rows`` labelled documents, chosen by a hash of the key.

    They are dealt to shards of about ``rows_each`` rows by another hash.

    A key labelled more than once counts once, with its smallest label; null
    labels and documents without a label are left out.
    """
    bound_batches(docs.sparkSession)
    chosen = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()) \
        .groupBy(F.col(key).alias("key")).agg(F.min(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("key"), "key").limit(most_rows)
    shards = chosen.count() // rows_each + 1
    chosen = chosen.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(5)), F.lit(shards)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "key")  # three numbers for each of at most most_rows rows


def fit_shards(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], np.ndarray]) -> np.ndarray:
    """Average of the weights that ``fit(texts, labels)`` gives on each shard of a sample.

    A shard is read in key order, so a rerun gives the same model.  An empty
    sample gives an empty array.
    """

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        texts = table.column("text")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        weights = fit(texts, table.column("label").to_numpy()).astype(np.float32)
        return pa.table({"rows": pa.array([table.num_rows], pa.int64()),
                         "weights": pa.array([weights.tobytes()], pa.binary())})

    parts = sample.groupBy("shard").applyInArrow(train, "rows long, weights binary").collect()
    if not parts:
        return np.empty(0, np.float32)
    parts.sort(key=lambda part: (part["rows"], bytes(part["weights"])))
    return np.average([np.frombuffer(part["weights"], np.float32) for part in parts], axis=0,
                      weights=[part["rows"] for part in parts]).astype(np.float32)
