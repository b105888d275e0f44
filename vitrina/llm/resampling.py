"""Importance resampling: draw the documents of a corpus that resemble a target best.

Texts are bags of hashed word n-grams.  How much more often a bucket of n-grams
occurs in the target than in the corpus is its gain; a document weighs the sum
of its n-grams' gains.  Random noise of the Gumbel distribution is added to the
weights, so that taking the highest scores draws documents without replacement
with probabilities that follow their weights.

Words come from one byte table (``byte_words``).  The hash of an n-gram is the
CRC-32 of its words joined by spaces, and starts from that of the n-gram without
the last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.byte_words import LETTERS_AND_DIGITS, word_blocks
from vitrina.llm.running import running_totals
from vitrina.llm.words import slices
from vitrina.session import bound_batches, checkpoint_root


def ngram_hashes(text: bytes | None, longest: int) -> Iterator[list[list[int]]]:
    """For each stretch of a text, the hashes of its runs of 1, 2, ... ``longest`` words."""
    carried: list[bytes] = []  # the last words of the stretch before, which runs may begin with
    for block in word_blocks(text, LETTERS_AND_DIGITS):
        words = carried + block
        hashes = list(map(crc32, words))
        found = [hashes[len(carried):]]
        for width in range(2, longest + 1):
            hashes = [crc32(b" " + word, start) for start, word in zip(hashes, words[width - 1:])]
            found.append(hashes[max(len(carried) - width + 1, 0):])
        carried = words[len(words) - longest + 1:] if len(words) >= longest else words
        yield found


def bucket_counts(table: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found: Counter[int] = Counter()
                for own in part.column("text").to_pylist():
                    for widths in ngram_hashes(own, longest):
                        for hashes in widths:
                            found.update(hashes)
                np.add.at(totals, np.fromiter(found, np.int64, len(found)) % buckets,
                          np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = table.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the log of how much likelier each bucket is in the target, each count raised by one."""
    every, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log(float((t + 1) * every) / float((s + 1) * wanted)))
            for s, t in zip(corpus.tolist(), target.tolist())]


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 10, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
             seed: int = 2024) -> DataFrame:
    """(key, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn: those with the highest scores, ties to the smaller key.  ``rank``
    numbers them from 1 in that order and is null for all others.  The noise
    depends on ``seed`` and the key only, so reruns draw the same documents.

    Null and blank texts have no words and weigh nothing.  Repeated rows come
    out once each and are drawn one by one; null keys go first among ties.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, features, weights = [], [], []
                for own in part.column("text").to_pylist():
                    found: Counter[int] = Counter()
                    n_words = 0
                    for widths in ngram_hashes(own, longest):
                        n_words += len(widths[0])
                        for hashes in widths:
                            found.update(hashes)
                    words.append(n_words)
                    features.append(found.total())
                    weights.append(sum([gain[feature % buckets] * n for feature, n in found.items()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(column, pa.int64()) for column in (words, features, weights))],
                    ["key", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(
        weigh, f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_features long, weight long")
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = weighed.withColumn("score", F.col("weight") + noise) \
        .withColumn("short", F.col("n_words") < least_words).withColumn("loss", -F.col("score")) \
        .withColumn("one", F.lit(1)).checkpoint()
    drawn = scored.filter("not short").count() * percent // 100
    ranked = running_totals(scored, ["short", "loss", "key"], "one")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))
