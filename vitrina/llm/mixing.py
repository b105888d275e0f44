"""Mix sources to target weights: an even schedule of equal blocks of words.

1. Every source gets a target, its weight's share of all words to take, but no
   more than a few times what it has.
2. The documents of a source are shuffled and strung together; the string,
   repeated as often as the target asks for, is cut into blocks of equal size.
3. Slots stand for the places of the mix.  Slot ``n`` is the point ``n`` times the
   golden ratio, without its whole part; these points fill the range from 0 to 1
   evenly from the first one on.  The source on whose part of the range a
   point falls gets the slot, so every stretch of the mix has the target shares.
4. A source's slots take its blocks in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.running import running_totals
from vitrina.session import checkpoint_root

GOLDEN = (5 ** 0.5 - 1) / 2


@dataclass
class Mixture:
    """``documents``: (row, key, source, size, source_size, target), one for each document.

    ``pieces``: (slot, row, start, words), the mix itself in the order of ``slot``: which words of which document.
    """

    documents: DataFrame
    pieces: DataFrame


def targets(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """``total`` shared by weight; what exceeds ``most_repeats`` times a size goes to the others by weight."""
    found, left = [0.0] * len(sizes), float(total)
    rest = [k for k, weight in enumerate(weights) if weight > 0]
    while rest:
        each = left / sum(weights[k] for k in rest)
        full = [k for k in rest if each * weights[k] > most_repeats * sizes[k]]
        for k in full or rest:
            found[k] = float(most_repeats * sizes[k]) if full else each * weights[k]
        left -= sum(found[k] for k in full)
        rest = [k for k in rest if k not in full] if full else []
    return found


def mix(docs: DataFrame, weights: dict[str | None, float], key: str = "doc_id", text: str = "text",
        source: str = "source", percent: float = 100, most_repeats: int = 3, block_words: int = 4096,
        seed: int = 1) -> Mixture:
    """Mix the documents of all sources, ``percent`` of all their words in total.

    ``weights`` names the sources, None being documents without one; sources it
    leaves out are not taken.  No document is taken more than ``most_repeats``
    times.  A source gets its target to the word; blocks for which the schedule
    has no slot left follow at its end.

    Null and blank texts have no words and are in no piece.  Repeated rows are
    documents of their own.  Reruns give the same mix.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"),
                        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("shuffled")).checkpoint()
    named = list(weights)
    found = {r["source"]: r["size"] for r in  # a number for each source
             sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sizes = [found.get(name, 0) for name in named]
    wanted = targets(sizes, [float(weights[name]) for name in named], sum(found.values()) * percent / 100, most_repeats)
    goals = [round(goal) for goal in wanted]

    places = [name for name in [*named, *(name for name in found if name not in weights)]]
    known = spark.createDataFrame(
        [(k, name, found.get(name, 0), *((wanted[k], goals[k]) if k < len(named) else (0.0, 0)))
         for k, name in enumerate(places)], "place int, name string, source_size long, target double, goal long")
    strung = running_totals(
        sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        ["place", "shuffled", "key", "size"], "size")
    begins = [0]
    for name in places:
        begins.append(begins[-1] + found.get(name, 0))
    first = F.col("before") - F.element_at(F.array(*map(F.lit, begins)), F.col("place") + 1)
    documents = strung.withColumn("first", first).withColumnRenamed("number", "row")

    # Where each document lies in its source's string, once for every time the string is repeated.
    laid = documents.filter("size > 0 and goal > 0").select(
        "row", "place", "size", "goal", F.explode(F.expr("sequence(first, goal - 1 + source_size, source_size)"))
        .alias("begin")).filter("begin < goal").withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("goal")))
    cut = laid.withColumn("block", F.explode(F.expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    start = F.greatest("begin", F.col("block") * block_words)
    cut = cut.select("row", "place", "block", (start - F.col("begin")).alias("start"),
                     (F.least("end", (F.col("block") + 1) * block_words) - start).alias("words"))

    slots, total = sum(-(-goal // block_words) for goal in goals), sum(goals) or 1
    ends, reached = [], 0
    for goal in goals:
        reached += goal
        ends.append(reached / total)
    point = (F.col("id") * GOLDEN) % 1
    drawn = spark.range(slots).select(
        F.col("id").alias("slot"), F.lit(1).alias("one"),
        F.size(F.filter(F.array(*map(F.lit, ends[:-1])).cast("array<double>"), lambda end: end <= point)).alias("place"))
    numbered = running_totals(drawn, ["place", "slot"], "one")
    starts = numbered.groupBy("place").agg(F.min("number").alias("least"))  # a row for each source
    ranked = numbered.join(F.broadcast(starts), "place").select(
        "place", "slot", (F.col("number") - F.col("least")).alias("block"))
    late = F.lit(slots) + F.col("block") * len(places) + F.col("place")
    pieces = cut.join(ranked, ["place", "block"], "left").select(
        F.coalesce("slot", late).alias("slot"), "row", "start", "words")
    return Mixture(documents.select("row", F.col("key").alias(key), F.col("source").alias(source), "size",
                                    "source_size", "target"), pieces)
