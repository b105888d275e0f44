"""How the sources of each language differ in their wording, and by which terms.

Every source of a language gives each of the language's terms a smoothed share;
two shares p and q differ by (p - q)^2 / (p + q).  A difference depends on the
counts alone, and few counts occur, while terms are many.  So terms are grouped
into cells of equal counts, and the difference is worked out once per cell:

* two sources differ by the sum over the cells of their counts;
* a source's outstanding terms lie in its highest cells.  Cells of equal
  difference are taken together, and only those that the report reaches are
  expanded into terms.

All arithmetic is on whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.byte_words import LETTERS, word_blocks
from vitrina.llm.joins import narrow
from vitrina.llm.words import slices
from vitrina.session import bound_batches, checkpoint_root

#: Counts that a task holds before it hands them on.
MOST_HELD = 400_000


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and how many documents have it.

    Every task counts its own documents, so a term comes up once or a few times for each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def counted() -> pa.RecordBatch:
            own = pa.array(np.repeat(np.arange(len(held)), [len(found) for found, _ in held.values()]))
            columns = [
                pa.array([lang for lang, _ in held], pa.string()).take(own),
                pa.array([source for _, source in held], pa.string()).take(own),
                pa.array([term for found, _ in held.values() for term in found], pa.binary()),
                pa.array([n for found, _ in held.values() for n in found.values()], pa.int64()),
                pa.array([having[term] for found, having in held.values() for term in found], pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for part in slices(batch, "text"):
                columns = (part.column(name).to_pylist() for name in ("lang", "source", "text"))
                for own_lang, own_source, own_text in zip(*columns):
                    found, having = held.setdefault((own_lang, own_source), (Counter(), Counter()))
                    seen: set[bytes] = set()
                    for words in word_blocks(own_text, LETTERS):
                        found.update(words)
                        seen.update(words)
                    having.update(seen)
                if sum(len(found) for found, _ in held.values()) > MOST_HELD:
                    yield counted()
        yield counted()

    return docs.select(_named(lang).alias("lang"), _named(source).alias("source"),
                       F.col(text).cast("binary").alias("text")) \
        .mapInArrow(count, "lang string, source string, term binary, n long, docs long") \
        .withColumn("term", F.col("term").cast("string"))


def _named(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _share(count: str, total: str) -> str:
    """A term's share in billionths and one more, with two occurrences added to each of the language's ``terms``."""
    return f"(1 + (1000000000BD * ({count} + 2)) div nullif({total} + 2 * terms, 0))"


def _difference(p: str, q: str) -> str:
    return f"((({p} - {q}) * ({p} - {q})) div ({p} + {q}))"


def _source_pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how much each two sources of a language differ over all its terms.

    The sum runs over the terms that both sources have, those that one of them
    has and those that neither has.  The last two follow from how many terms a
    source has at each count, so only shared terms are joined.
    """
    groups = groups.withColumn("none", F.expr(_share("0", "total")))
    a = groups.select("lang", "terms", F.col("source").alias("a"), F.col("none").alias("none_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("none").alias("none_b"))
    pairs = narrow(a.join(b, "lang").filter("a < b"))
    neither = _difference("none_a", "none_b")

    def summed(rows: DataFrame, each: str) -> DataFrame:
        return rows.groupBy("lang", "a", "b").agg(F.sum(F.expr(each)).alias("value"))

    # A share follows from a source's count: one for each cell of equal counts.
    cells = narrow(used.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("size"))
                   .join(groups, ["lang", "source"])
                   .select("lang", "source", "n", "size", F.expr(_share("n", "total")).alias("share")))
    shares = used.join(cells, ["lang", "source", "n"]).select("lang", "term", "source", "share")
    both = shares.withColumnsRenamed({"source": "a", "share": "p"}).join(
        shares.withColumnsRenamed({"source": "b", "share": "q"}), ["lang", "term"]).filter("a < b")
    parts = [
        pairs.select("lang", "a", "b", F.expr(f"coalesce(terms * {neither}, 0L)").alias("value")),
        summed(cells.withColumnsRenamed({"source": "a", "share": "p"}).join(pairs, ["lang", "a"]),
               f"size * ({_difference('p', 'none_b')} - {neither})"),
        summed(cells.withColumnsRenamed({"source": "b", "share": "q"}).join(pairs, ["lang", "b"]),
               f"size * ({_difference('none_a', 'q')} - {neither})"),
        summed(both.join(pairs, ["lang", "a", "b"]),
               f"{_difference('p', 'q')} - {_difference('p', 'none_b')} - {_difference('none_a', 'q')} + {neither}"),
    ]
    whole = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    return whole.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")


def _outstanding_terms(used: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """(lang, source, item, value) of the ``most`` terms by which each source stands out from its language."""
    cell = ["lang", "source", "n", "lang_n"]
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    cells = used.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")).join(groups, ["lang", "source"]) \
        .filter(F.expr(f"{p} > {q}")).select(*cell, "size", F.expr(_difference(p, q)).alias("value")).checkpoint()
    highest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Every value has a term at least, so no more than `most` values can be reached.
    reached = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size")) \
        .withColumn("place", F.row_number().over(highest)).filter(F.col("place") <= most) \
        .withColumn("before", F.sum("size").over(highest) - F.col("size")).filter(F.col("before") < most)
    reached = narrow(cells.join(reached.select("lang", "source", "value"), ["lang", "source", "value"]).drop("size"))
    return used.join(reached, cell).select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has every other source of the language, part ``term`` the
    ``most_terms`` terms that the source uses more than the language does.  The
    greatest ``value`` has rank 1; ties go by the item's UTF-8 bytes.

    Terms are runs of letters and non-ASCII characters with A-Z in lower case
    that ``least_docs`` documents of the language or more have.  A null text,
    language or source counts as an empty one.  A source without any term is
    compared like all others, and sources of a language without terms differ by 0.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    # Dealt by language and term once, which serves the sums of the sources and those of the language.
    term = Window.partitionBy("lang", "term")
    used = term_counts(docs, text, lang, source).repartition("lang", "term") \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .withColumn("lang_n", F.sum("n").over(term)).withColumn("lang_docs", F.sum("docs").over(term)) \
        .filter(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs").checkpoint()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = used.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select(_named(lang).alias("lang"), _named(source).alias("source")).distinct() \
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .na.fill(0, ["total", "terms", "lang_total"])
    groups = narrow(groups)

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                            F.row_number().over(order).alias("rank"))

    terms = ranked(_outstanding_terms(used, groups, most_terms), "term").filter(F.col("rank") <= most_terms)
    return ranked(_source_pairs(used, groups), "pair").union(terms)
