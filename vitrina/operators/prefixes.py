"""Pairs of sets that may be similar, by the rarest items of each set.

All items are put in one order, rare ones first.  Two similar sets share so
many items that their first shared one stands near the front of both, so only
the fronts are joined.  How far a front reaches depends on the other set's
size; the larger set of a pair lists its items under the sizes that each of
them still allows.  The more texts use the same words, the more sets meet by
chance; most of those are told apart by a sketch of 128 bits before any full
sets are fetched.  No similar pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items are counted in this many slots (a power of two); the counts only choose the order.
SLOT_BITS = 20

#: A label with more rows than this on one item is kept from being paired with itself.
LARGE_LABEL = 10


def _size_class(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(size) / math.log(1.05)).astype(np.int32)


def _sketch(items: np.ndarray) -> np.ndarray:
    """Two numbers of 64 bits, one bit of which each item flips: they differ in no more bits than two sets in items."""
    flips = np.bincount(items & 127, minlength=128).astype(np.uint8) & 1
    return np.packbits(flips).view(np.int64)


def _front(items: np.ndarray, often: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """(item, size class, larger, place) of the items by which a set can meet a similar one."""
    size = len(items)
    counts = often[items.view(np.uint64) >> np.uint64(64 - SLOT_BITS)]
    order = np.lexsort((items, counts))[:size * (100 - percent) // 100 + 1]
    place = np.arange(len(order))
    shared = counts[order] > 1
    # As the larger set: sizes of the other one, from the least similar size to what the items from here on allow.
    least = (percent * size + 99) // 100
    most = np.minimum(size, (size - place) * (100 + percent) // percent - size)
    mine = np.flatnonzero(shared & (most >= least))
    lowest = _size_class(np.array([least]))[0]
    classes = _size_class(most[mine]) - lowest + 1
    at = np.repeat(mine, classes)
    step = np.arange(len(at)) - np.repeat(np.cumsum(classes) - classes, classes)
    # As the smaller one: its own size.
    small = np.flatnonzero(shared & (place * (100 + percent) <= size * (100 - percent)))
    places = np.concatenate([at, small])
    return (items[order[places]], np.concatenate([lowest + step, np.repeat(_size_class(np.array([size])), len(small))]),
            np.arange(len(places)) < len(at), places)


def _fronts(sets: DataFrame, percent: int) -> DataFrame:
    """(item, class, larger, place, size, low, high, node, label) for sets (node, label, items) of hashes."""
    slots = sets.select(F.explode("items").alias("item")) \
        .groupBy(F.shiftrightunsigned("item", 64 - SLOT_BITS).alias("slot")).count().toArrow()
    often = np.zeros(1 << SLOT_BITS, np.int64)
    often[slots.column("slot").to_numpy()] = slots.column("count").to_numpy()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("items")
            for first in range(0, len(column), 1000):
                own = [column[row].values.to_numpy() for row in range(first, min(first + 1000, len(column)))]
                fronts = [_front(items, often, percent) for items in own]
                lengths = [len(front[0]) for front in fronts]
                low, high = np.repeat([_sketch(items) for items in own], lengths, axis=0).T
                rows = pa.array(np.repeat(np.arange(first, first + len(own)), lengths))
                item, kind, larger, place = (np.concatenate(parts) for parts in zip(*fronts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(item, pa.int64()), pa.array(kind, pa.int32()), pa.array(larger),
                    pa.array(place, pa.int64()), pa.array(np.repeat([len(items) for items in own], lengths), pa.int64()),
                    pa.array(low), pa.array(high),
                    batch.column("node").take(rows), batch.column("label").take(rows)],
                    ["item", "class", "larger", "place", "size", "low", "high", "node", "label"])

    kind = sets.schema["node"].dataType.simpleString()
    return sets.mapInArrow(cut, "item long, class int, larger boolean, place long, size long, "
                                f"low long, high long, node {kind}, label {kind}")


def possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """(node, hub) of sets (node, label, items) with different labels that may be similar.

    It has every such pair with a Jaccard similarity of ``percent`` / 100 or
    more, and some others.  ``items`` are distinct and none of them is null.
    """
    hashed = sets.select("node", "label", F.transform("items", lambda item: F.xxhash64(item)).alias("items"))
    fronts = _fronts(hashed.filter(F.size("items") > 0), percent).checkpoint()
    met = ["item", "class"]
    # Members of an item's largest label meet only the others, so that a large group is not paired with itself.
    # Without a large one, all meet all and their rows need not be doubled.
    labels = fronts.groupBy(*met, "label").agg(F.count(F.lit(1)).alias("rows"))
    main = labels.groupBy(*met).agg(F.max(F.struct("rows", "label")).alias("main"),
                                    F.count(F.lit(1)).alias("labels")).filter("labels > 1").drop("labels")
    fronts = fronts.join(main, met).withColumn("large", F.col("main.rows") > LARGE_LABEL) \
        .withColumn("main", F.col("large") & (F.col("label") == F.col("main.label"))).checkpoint()
    larger = fronts.filter("larger").select(
        *met, F.explode(F.when(F.col("main") | ~F.col("large"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
        .alias("main"), "node", "label", "size", "place", "low", "high")
    smaller = fronts.filter("not larger").select(
        *met, "main", F.col("node").alias("hub"), F.col("label").alias("l"), F.col("size").alias("s"),
        F.col("place").alias("p"), F.col("low").alias("lo"), F.col("high").alias("hi"))
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("lo"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("hi")))
    return larger.join(smaller, [*met, "main"]).filter(
        (F.col("label") != F.col("l")) & ((F.col("size") > F.col("s")) | (F.col("size") == F.col("s"))
                                          & (F.col("node") < F.col("hub")))
        & ((100 + percent) * F.least(F.col("size") - F.col("place"), F.col("s") - F.col("p"))
           >= percent * (F.col("size") + F.col("s")))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("s")))).select("node", "hub").distinct()
