"""Nearest neighbours by inner product, with early abandoning inside probed lists.

Vectors get one more coordinate that makes all of them equally long; then the
largest inner product is the smallest distance.  A random rotation spreads
each vector's length evenly over its coordinates, so that the distance over
the first ``t`` of them predicts the whole one.  Vectors are kept in lists
around centres; a query probes the nearest lists.  Within a list, distances
grow by blocks of columns, and after each block a candidate is given up when
a hypothesis test says that it can't reach the nearest found so far.  What is
left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

#: Vectors and queries that are compared at a time; larger lists are split.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 4096, 256
COLUMNS_AT_ONCE = 16
#: Width of the test's confidence interval: larger gives up less.
CONFIDENCE = 2.1


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def centres_of(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of a sample; a centre without vectors moves to a random one."""
    random = np.random.default_rng(3)
    centres = vectors[random.choice(len(vectors), count, replace=False)].copy()
    for _ in range(rounds):
        near = (centres @ vectors.T - (centres * centres).sum(1)[:, None] / 2).argmax(0)
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None],
                           vectors[random.choice(len(vectors), count)])
    return centres


class _Space:
    """Turns vectors into equally long, rotated ones."""

    def __init__(self, width: int, longest: float):
        self.longest = longest
        self.rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((width + 1, width + 1)))[0]

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float64)
        rest = np.sqrt(np.maximum(self.longest ** 2 - (rows * rows).sum(1), 0))
        return (np.column_stack([rows, rest]) @ self.rotation).astype(np.float32)

    def queries(self, rows: np.ndarray) -> np.ndarray:
        """Queries at length one with nothing in the added coordinate: their nearest stays the same."""
        rows = rows.astype(np.float64)
        rows = rows / np.linalg.norm(rows, axis=1)[:, None] * self.longest
        return (np.column_stack([rows, np.zeros(len(rows))]) @ self.rotation).astype(np.float32)


def _survivors(queries: np.ndarray, vectors: np.ndarray, k: int, within: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among a query's ``k`` nearest, at squared distances ``within``."""
    width = vectors.shape[1]
    seeds = vectors[:4 * k]
    reached = ((queries * queries).sum(1)[:, None] + (seeds * seeds).sum(1) - 2 * queries @ seeds.T)
    limit = np.partition(reached, k - 1, axis=1)[:, k - 1] if len(seeds) > k else np.full(len(queries), np.inf)
    limit = np.minimum(limit, within)
    q, v, so_far = None, None, None
    for at in range(0, width, COLUMNS_AT_ONCE):
        own_q, own_v = queries[:, at:at + COLUMNS_AT_ONCE], vectors[:, at:at + COLUMNS_AT_ONCE]
        if q is None:
            so_far = (own_q * own_q).sum(1)[:, None] + (own_v * own_v).sum(1) - 2 * own_q @ own_v.T
        else:
            step = own_q[q] - own_v[v]
            so_far = so_far + (step * step).sum(1)
        seen = min(at + COLUMNS_AT_ONCE, width)
        bound = limit * (seen / width if seen < width else 1) * (1 + CONFIDENCE / np.sqrt(seen)) ** (
            2 if seen < width else 0) * 1.0001 + 1e-6
        if q is None:
            q, v = np.nonzero(so_far <= bound[:, None])
            so_far = so_far[q, v]
        else:
            kept = so_far <= bound[q]
            q, v, so_far = q[kept], v[kept], so_far[kept]
    return q, v


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                       vector: str = "embedding", probed: float = 0.65, most_sampled: int = 20_000) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest found of every row of ``queries``.

    ``score`` is the inner product in double precision; ties go to the smaller
    key, and a query is no neighbour of its own key.  Every vector is in the
    index; only its centres are fitted, on ``most_sampled`` vectors at most.
    ``probed`` is the share of the lists that a query looks into.  Vectors
    without clusters need the given one for nine in ten true neighbours;
    clustered ones get by with far less.

    Vectors that are null, all zero or hold nulls or non-finite numbers take
    no part, nor do those of another length than most.  Of vectors repeated
    exactly, the ``k`` + 1 smallest keys are indexed: no query can return more.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(table: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select(F.col(key).cast("long").alias("id"), values.alias("v")) \
            .filter(F.col("id").isNotNull() & good & F.exists("v", lambda x: x != 0))

    every = usable(vectors)
    lengths = every.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    empty = spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if not lengths:
        return empty
    width = lengths[0]["n"]
    copies = Window.partitionBy("v").orderBy("id")
    index = every.filter(F.size("v") == width).withColumn("copy", F.row_number().over(copies)) \
        .filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable(queries).filter(F.size("v") == width)

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = index.agg(F.count(F.lit(1)), F.max(norm)).first()
    space = _Space(width, longest)
    sample = index.orderBy(F.xxhash64("id")).limit(most_sampled).select("v").toArrow().column("v").combine_chunks()
    fitted = space.vectors(_matrix(sample))
    lists = max(1, min(int(count ** 0.5), len(fitted) // 16))
    centres = centres_of(fitted, lists)
    half = (centres * centres).sum(1) / 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (space.vectors(_matrix(batch.column("v"))) @ centres.T - half).argmax(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], ["id", "v", "list"])

    placed = index.mapInArrow(place, "id long, v array<double>, list int").checkpoint()
    sizes = np.zeros(lists, np.int64)
    for row in placed.groupBy("list").count().collect():  # as many rows as centres
        sizes[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(half - space.queries(_matrix(batch.column("v"))) @ centres.T, axis=1)
                # The nearest lists, and more of them while they hold too few vectors.
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                wanted = (np.arange(lists) < probed * lists) | (before < 4 * k)
                rows, ranks = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows)), batch.column("v").take(pa.array(rows)),
                    pa.array(order[rows, ranks], pa.int32()), pa.array(ranks == 0)], ["id", "v", "list", "first"])

    def packed(table: DataFrame, name: str, at_once: int) -> DataFrame:
        """Rows of a list, about ``at_once`` together."""
        parts = table.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / at_once))
        return table.join(F.broadcast(parts), "list").groupBy("list", part.alias("part")).agg(
            F.collect_list(F.struct(*[c for c in table.columns if c != "list"])).alias(name)).select("list", name)

    probing = asked.mapInArrow(probe, "id long, v array<double>, list int, first boolean").checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, asked_here = batch.column("vectors")[row].values, batch.column("queries")[row].values
                ids, theirs = own.field("id").to_numpy(), asked_here.field("id").to_numpy()
                rows, wanted = _matrix(own.field("v")), _matrix(asked_here.field("v"))
                least = asked_here.field("least").to_numpy()
                within = 2 * longest ** 2 - 2 * longest * least / np.linalg.norm(wanted, axis=1)
                q, v = _survivors(space.queries(wanted), space.vectors(rows), k + 1, within)
                scores = np.einsum("ij,ij->i", wanted[q], rows[v])
                useful = (theirs[q] != ids[v]) & (scores >= least[q] - 1e-9 * longest ** 2)
                q, v, scores = q[useful], v[useful], scores[useful]
                order = np.lexsort((ids[v], -scores, q))
                q, v, scores = q[order], v[order], scores[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pa.RecordBatch.from_arrays([pa.array(theirs[q[best]]), pa.array(ids[v[best]]),
                                                  pa.array(scores[best])], ["query_id", "id", "score"])

    def compared(queries_of_lists: DataFrame) -> DataFrame:
        return packed(placed, "vectors", VECTORS_AT_ONCE) \
            .join(packed(queries_of_lists, "queries", QUERIES_AT_ONCE), "list").select("vectors", "queries") \
            .mapInArrow(search, "query_id long, id long, score double")

    # What a query finds in its nearest list is what vectors of its other lists have to reach.
    near = compared(probing.filter("first").select("list", "id", "v", F.lit(float("-inf")).alias("least"))).distinct() \
        .checkpoint()
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = near.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k) \
        .groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")) \
        .filter(F.col("n") == k).select("id", "least")
    others = probing.filter("not first").join(best, "id", "left") \
        .select("list", "id", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    found = near.union(compared(others)).distinct()
    return found.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
