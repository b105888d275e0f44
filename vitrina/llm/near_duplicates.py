"""Near-duplicate documents by the similarity of their word shingles.

1. A document is the set of its word shingles.  Documents with equal sets are
   one node from here on, so a text copied a million times costs one node.
2. One-permutation hashing sketches a node: each shingle's hash picks one of
   ``bands * rows`` bins and each bin keeps its smallest hash.  An empty bin
   borrows from the first full one in a fixed random order of its own
   (optimal densification).  Every band of bins is hashed to a bucket.
3. Within a bucket only star-shaped candidate edges are made, from each member
   to a hub.  The hub is the member whose buckets are fullest: in a group of
   edited copies that is the text they were made from.
4. Each edge is confirmed on the full shingle sets.  Buckets that still hold
   several components get another hub, until a round links few of those it compared.
5. Members of buckets that hold several components even then are joined on
   their rarest shingles, which finds every similar pair among them.

The number of edges to hubs is the number of bucket members times the few
rounds, whatever the size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.joins import narrow
from vitrina.llm.words import WordHasher, mix, slices, text_bytes, word_ngrams
from vitrina.operators.links import shared_buckets, similar_groups
from vitrina.session import bound_batches, checkpoint_root


def shingle_sets(hasher: WordHasher, texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its one shingle; a text without words has the empty set.
    """
    hashes, _, bounds = hasher(*text_bytes(texts))
    grams, ends = word_ngrams(hashes, bounds, width)
    sets = [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    counts = np.diff(bounds)
    for short in range(1, width):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            grams, ends = word_ngrams(hashes, bounds, short)
            for row in rows:
                sets[row] = grams[ends[row]:ends[row + 1]]
    return sets


class _Sketcher:
    """One-permutation MinHash with optimal densification, cut into hashed bands."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        self.lenders = np.argsort(np.random.default_rng(11).random((self.bins, self.bins)), axis=1)
        self.salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        bins = (((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)).astype(np.int64)
        first = np.ones(len(bins), bool)  # hashes ascend, so a bin's first is its smallest
        first[1:] = bins[1:] != bins[:-1]
        kept = np.zeros(self.bins, np.uint64)
        full = np.zeros(self.bins, bool)
        kept[bins[first]] = hashes[first]
        full[bins[first]] = True
        empty = np.flatnonzero(~full)
        if len(empty):
            order = self.lenders[empty]
            kept[empty] = kept[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
        keys = self.salts.copy()
        for column in kept.reshape(self.bands, self.rows).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys.view(np.int64)


def _digest(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def sketches(docs: DataFrame, key: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """(key, text_hash, n_shingles, node, buckets): one row per document; node names its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sketcher = WordHasher(), _Sketcher(bands, rows)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(hasher, part.column("text"), width)
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), part.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) for s in sets], pa.binary()),
                    pa.array([sketcher(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["key", "text_hash", "n_shingles", "node", "buckets"])

    return docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).cast("binary").alias("text")) \
        .mapInArrow(sketch, "key long, text_hash long, n_shingles long, node binary, buckets array<long>")


def _full_sets(docs: DataFrame, key: str, text: str, nodes: DataFrame, width: int, repeated: bool) -> DataFrame:
    """(node, items) of the given nodes, read again from one document of each, its ``sample`` (key, text_hash)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(hasher, part.column("text"), width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([_digest(s) for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["node", "items"])

    own = docs.select(F.struct(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash")).alias("own"),
                      F.col(text).cast("binary").alias("text")) \
        .join(nodes.select("sample"), F.col("own").eqNullSafe(F.col("sample")), "left_semi")
    if repeated:  # rows that the table holds several times are read once
        own = own.groupBy("own").agg(F.first("text").alias("text"))
    return own.select("text").mapInArrow(read, "node binary, items array<long>")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                    width: int = 5, bands: int = 25, rows: int = 5) -> DataFrame:
    """(key, text_hash, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their ``width``-word shingle sets have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest
    key reachable over links and ``kept`` marks that document.  With the given
    bands a pair at 0.8 misses every bucket with a probability of about
    5e-5, one at 0.85 with 4e-7.

    Null and blank texts have no shingles and are linked with nothing.
    Repeated rows come out once each, in one component.  A null key is never
    the smallest; a component of null keys only has a null ``component_id``,
    and its rows are kept.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows_in = sketches(docs, key, text, width, bands, rows).checkpoint()
    sample = F.struct("key", "text_hash")
    nodes = rows_in.filter("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.min(sample).alias("sample"), F.first("buckets").alias("buckets"))
    repeated = not rows_in.groupBy("key", "text_hash").count().filter("count > 1").isEmpty()
    member = shared_buckets(nodes.select("node", F.explode("buckets").alias("bucket")))
    compared = nodes.select("node", "sample").join(member.select("node").distinct(), "node", "left_semi")
    labels = similar_groups(member, _full_sets(docs, key, text, compared, width, repeated).checkpoint(), percent)
    named = nodes.select("node", F.col("key").alias("component_id"))
    if labels is not None:
        linked = named.join(labels, "node").checkpoint()
        # One row for each group; few enough, they are sent to the nodes, however many of them one group has.
        least = narrow(linked.groupBy("label").agg(F.min("component_id").alias("least")))
        named = named.join(linked.join(least, "label").select("node", "least"), "node", "left") \
            .select("node", F.coalesce("least", "component_id").alias("component_id"))
    return rows_in.join(named, "node", "left").select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
