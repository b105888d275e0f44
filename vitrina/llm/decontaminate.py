"""Benchmark passages in documents, found by a prefix-filtered join of shingles.

A benchmark item is cut into windows of ``window`` consecutive words; a
shorter item is one window.  A document is hit where it contains all words of
a window in order.

1. A window is seen as its set of short word shingles.  Shingles are ordered
   by how often they occur in the documents.  To contain a window a document
   must contain its rarest shingle, so that one is the prefix that is joined.
2. A match of the prefix fixes where the window would start; starts that
   leave the document are dropped.
3. The words around a match are compared with the window, word by word.

Everything is DataFrame expressions.  The documents are read once for every
``TOKENS_AT_ONCE`` distinct shingles of the benchmark, keeping only the places
where one of them occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

#: Words of a shingle; windows of fewer words are one shingle.
WIDTH = 3

#: Shingles of the benchmark that one pass over the documents looks for.
TOKENS_AT_ONCE = 20_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _with_words(table: DataFrame, columns: list[Column], text: str) -> DataFrame:
    """``columns`` and the words of a text, worked out once per row however often they are used."""
    return table.select(*columns, F.explode(F.array(words(F.col(text)))).alias("words"))


def _shingle(at: str, width: int) -> str:
    return f"xxhash64({width}, " + ", ".join(f"get(words, {at} + {k})" for k in range(width)) + ")"


def _windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, length, window): every window of every item, its words joined by spaces."""
    items = _with_words(benchmark, [F.col(item).cast("string").alias("item")], text).filter("size(words) > 0")
    starts = items.select("item", "words", F.expr(f"explode(sequence(1, greatest(size(words) - {window - 1}, 1)))")
                          .alias("start"))
    own = starts.select("item", F.expr(f"slice(words, start, {window})").alias("words"))
    return own.select("item", F.size("words").alias("length"), F.array_join("words", " ").alias("window")).distinct()


def _tokens(windows: DataFrame) -> DataFrame:
    """(window, length, offset, token): every shingle of every distinct window."""
    own = windows.select("window", "length").distinct() \
        .select("window", "length", F.explode(F.array(F.split("window", " "))).alias("words"))
    places = own.select("*", F.expr(f"explode(sequence(0, greatest(length - {WIDTH}, 0)))").alias("offset"))
    token = F.expr(_shingle("offset", WIDTH))
    for width in range(1, WIDTH):
        token = F.when(F.col("length") == width, F.expr(_shingle("offset", width))).otherwise(token)
    return places.select("window", "length", "offset", token.alias("token"))


def _places(docs: DataFrame, key: str, text: str, tokens: list[int], widths: list[int], window: int) -> DataFrame:
    """(key, text_hash, n_words, hits): where one of the tokens begins, with the words around it."""
    read = _with_words(docs, [F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")], text)
    listed = ", ".join(f"{t}L" if t > -(1 << 63) else "-9223372036854775807L - 1L" for t in tokens) or "NULL"
    parts = [f"transform(filter(sequence(0, size(words) - 1), i -> {_shingle('i', width)} IN ({listed})), "
             f"i -> struct(i AS at, {_shingle('i', width)} AS token, greatest(i - {window - 1}, 0) AS first, "
             f"slice(words, greatest(i - {window - 1}, 0) + 1, {2 * window - 1}) AS near))" for width in widths]
    found = parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"
    return read.select("key", "text_hash", F.size("words").cast("long").alias("n_words"),
                       F.when(F.size("words") > 0, F.expr(found)).alias("hits"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 13,
                  one_in: int = 20) -> DataFrame:
    """(key, text_hash, n_words, n_hit, items, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the items with such windows as sorted strings, and a document is
    ``contaminated`` when one in ``one_in`` of its words or more is hit.

    Null texts have no words, and nothing can be found in them; null or blank
    items are found nowhere and null item ids are not listed.  Repeated rows
    come out once each.
    """
    checkpoint_root(docs.sparkSession)
    windows = _windows(benchmark, item, item_text, window).checkpoint()
    tokens = _tokens(windows).checkpoint()
    names = tokens.select("token").distinct()
    widths = sorted(min(r[0], WIDTH) for r in windows.groupBy(F.least("length", F.lit(WIDTH))).count().collect())
    passes = names.count() // TOKENS_AT_ONCE + 1
    places = []
    for own in range(passes):
        wanted = names.filter(F.pmod(F.hash("token"), F.lit(passes)) == own).collect()  # about TOKENS_AT_ONCE numbers
        places.append(_places(docs, key, text, sorted(r[0] for r in wanted), widths or [WIDTH], window).checkpoint())
    rows = places[0].select("key", "text_hash", "n_words")
    hits = None
    for found in places:
        found = found.select("key", "text_hash", "n_words", F.inline("hits"))
        hits = found if hits is None else hits.union(found)

    often = hits.groupBy("token").agg(F.count(F.lit(1)).alias("often"))
    prefix = tokens.join(often, "token", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "token", "offset")).alias("rarest")) \
        .filter("rarest.often > 0").select("window", "length", "rarest.token", "rarest.offset")
    start = F.col("at") - F.col("offset")
    found = hits.join(prefix, "token") \
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words"))) \
        .filter(F.array_join(F.expr("slice(near, at - offset - first + 1, length)"), " ") == F.col("window")) \
        .select("key", "text_hash", start.alias("start"), (start + F.col("length")).alias("stop"), "window") \
        .checkpoint()

    # The words under overlapping windows count once: go through them in order of their starts.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("stop"), F.lit(0).alias("hit")),
        lambda seen, w: F.struct(
            F.greatest(seen["stop"], w["stop"]).alias("stop"),
            (seen["hit"] + F.greatest(w["stop"] - F.greatest(w["start"], seen["stop"]), F.lit(0))).alias("hit")),
        lambda seen: seen["hit"])
    spans = found.groupBy("key", "text_hash").agg(covered.cast("long").alias("n_hit"))
    named = found.select("key", "text_hash", "window").distinct().join(windows.select("window", "item"), "window") \
        .groupBy("key", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    marked = spans.join(named.withColumnsRenamed({"key": "k", "text_hash": "h"}),
                        F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h"))) \
        .select("k", "h", "n_hit", "items")
    return rows.join(marked, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left") \
        .select(F.col("key").alias(key), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.lit(one_in) * F.col("n_hit") >= F.col("n_words")))
