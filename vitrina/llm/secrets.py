"""Credentials in texts: long character runs and assigned values, judged by a random forest.

Every run of letters, digits and ``+ / _ -`` of 16 characters or more is a
candidate, and so is every value assigned to a credential name, whatever its
length and characters.  Most of them are harmless: long words, addresses, numbers.  A
forest trained on labelled findings tells them apart by length, character
transitions, how much of the run dictionary words cover, whether it is part of
a path or an address, and the words next to it.

Callers can give labelled findings of their own.  Without them, a finding is
labelled by what it is assigned to and by the openings of issued keys; the
forest then doesn't see either, so that it can't just repeat the labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import slices
from vitrina.session import bound_batches

_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

#: Names that credentials are assigned to.
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "bearer", "credential")

#: A credential name at the end of a text, as a word or the last part of a camelCase name.
_NAME = re.compile(r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:" + "|".join(CREDENTIAL_WORDS) + r")[^A-Za-z]*$")

#: An assignment, and what may stand between it and the name before it.
_SIGN = re.compile(r"[=:]+>?[^\S\n]*")
_JOINT = re.compile(r"[\"'`\]]{0,2}[^\S\n]*$")

_QUOTED = re.compile(r"""(["'`])((?:\\.|(?!\1)[^\\\n])+)\1""")

#: A value without quotes ends at a space, a quote, a tag or a separator before the next assignment.
_PLAIN = re.compile(r"""(?:(?![,;&](?:\s|$|[\w.-]+\s*=))[^\s"'`<])+""")

#: Characters before an assignment in which its name is looked for.
_REACH = 60

#: Openings of keys that well-known services issue.
ISSUED = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "rk_live_", "AIza")

FEATURES = ("length", "digits", "capitals", "class changes", "letter changes", "distinct", "dictionary",
            "path", "address", "dictionary word before", "dictionary word after",
            "assigned", "credential word before")

#: The last features, which the built-in labels rest on.
LABELLING = 2

#: One labelled finding in so many is kept from the forest, to check it.
HELD_OUT = 5


def common_words(docs: DataFrame, text: str = "text", most_words: int = 5000) -> list[str]:
    """The words of three to twelve letters that most texts have, at most ``most_words``."""
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))).alias("word"))
    return [r["word"] for r in found.groupBy("word").count().filter("count > 2")
            .orderBy(F.desc("count"), "word").limit(most_words).collect()]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate, in order; a run inside an assigned value is one of its own.

    A plain value ends at the next credential name at the latest, so every part
    of a text is read a fixed number of times.
    """
    spans = {match.span() for match in _RUN.finditer(text)}
    assigned = []  # where a credential name begins and where its value does
    for sign in _SIGN.finditer(text):
        before = text[max(0, sign.start() - _REACH):sign.start()]
        before = before[:_JOINT.search(before).start()]
        name = _NAME.search(before) if before[-1:].isalnum() else None
        if name and not re.search(r"\s", name[0]):
            assigned.append((max(0, sign.start() - _REACH) + name.start(), sign.end()))
    for (_, at), (following, _) in zip(assigned, [*assigned[1:], (len(text), 0)]):
        quoted = _QUOTED.match(text, at)
        plain = None if quoted else _PLAIN.match(text, at, max(at, following))
        if quoted:
            spans.add(quoted.span(2))
        elif plain:  # without the end of a sentence or a bracket around the assignment
            end = at + len(plain[0].rstrip(".)]}"))
            if end > at:
                spans.add((at, end))
    return sorted(spans)


def _features(text: str, start: int, end: int, dictionary: frozenset[str]) -> list[float]:
    run = text[start:end]
    size, lowered = len(run), run.lower()
    kinds = [_kind(c) for c in run]
    pairs = list(zip(lowered, lowered[1:]))
    vowels = sum((a in "aeiou") != (b in "aeiou") for a, b in pairs if a.isalpha() and b.isalpha())
    covered, at = 0, 0
    while at < size:
        word = next((n for n in range(min(12, size - at), 2, -1) if lowered[at:at + n] in dictionary), 0)
        covered += word
        at += word or 1
    before, after = text[max(0, start - 40):start], text[end:end + 40]
    words_before = re.findall(r"[A-Za-z]+", before.lower())
    words_after = re.findall(r"[A-Za-z]+", after.lower())
    return [float(size), kinds.count(0) / size, kinds.count(2) / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size, vowels / size, len(set(run)) / math.sqrt(size),
            covered / size, float("/" in run or before.endswith(("/", "."))), float("@" in before[-1:] + after[:1]),
            float(bool(words_before) and words_before[-1] in dictionary),
            float(bool(words_after) and words_after[0] in dictionary),
            float(bool(re.search(r"[=:]>?\s*[\"'`]?$", before))), float(bool(_NAME.search(before)))]


def candidates(docs: DataFrame, dictionary: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_hash, start, end, features, known) of every candidate; places count characters.

    ``known`` labels findings by what they are assigned to: true for values of
    credential names and for keys with an issuer's opening, false for what
    stands in running text.  It is null for values of other names and for
    common words assigned to a credential name.
    """
    known_words = frozenset(dictionary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, ends, features, known = [], [], [], [], []
                for row, value in enumerate(part.column("text").to_pylist()):
                    for start, end in _spans(value or ""):
                        own = _features(value, start, end, known_words)
                        rows.append(row)
                        starts.append(start)
                        ends.append(end)
                        features.append(own)
                        known.append(_label(value[start:end], own))
                taken = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(taken), part.column("text_hash").take(taken), pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()), pa.array(features, pa.list_(pa.float64())), pa.array(known, pa.bool_())],
                    ["key", "text_hash", "start", "end", "features", "known"])

    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")) \
        .mapInArrow(find, f"key {docs.schema[key].dataType.simpleString()}, text_hash long, start int, end int, "
                          "features array<double>, known boolean").withColumnRenamed("key", key)


def _label(run: str, features: list[float]) -> bool | None:
    named = dict(zip(FEATURES, features))
    if run.startswith(ISSUED) and len(run) >= 20:
        return True
    if not named["assigned"]:
        return False
    return True if named["credential word before"] and named["dictionary"] < 1 else None


def train_forest(findings: DataFrame, features: int = len(FEATURES), trees: int = 30
                 ) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (features, known), by the first ``features``; None without both labels."""
    labelled = findings.filter("known is not null").select(
        array_to_vector(F.slice("features", 1, features)).alias("vector"),
        F.col("known").cast("double").alias("label")).checkpoint()
    if labelled.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=6, seed=1) \
        .fit(labelled)


def scored(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Candidates with the forest's ``score``, 0 to 1; without a forest, their label and else 0."""
    if forest is None:
        return found.withColumn("score", F.coalesce(F.col("known").cast("double"), F.lit(0.0))).drop("features")
    seen = array_to_vector(F.slice("features", 1, forest.numFeatures))
    return forest.setFeaturesCol("vector").transform(found.withColumn("vector", seen)) \
        .withColumn("score", vector_to_array("probability")[1]) \
        .drop("features", "vector", "rawPrediction", "probability", "prediction")


def labelled_findings(found: DataFrame, key: str, most_each: int) -> DataFrame:
    """The labelled ones of all candidates, at most ``most_each`` of each label or so, chosen by a hash."""
    labelled = found.filter("known is not null")
    parts = {r["known"]: r["count"] // most_each + 1 for r in labelled.groupBy("known").count().collect()}
    one_in = F.when(F.col("known"), F.lit(parts.get(True, 1))).otherwise(F.lit(parts.get(False, 1)))
    return labelled.filter(F.pmod(F.xxhash64(key, "text_hash", "start"), one_in) == 0)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", labels: DataFrame | None = None,
                 most_labelled: int = 20_000, most_words: int = 5000) -> DataFrame:
    """(key, text_hash, start, end, known, held_out, score) of every candidate of every text.

    ``labels`` (key, start, end, is_secret) are findings that someone has
    judged; a finding judged both ways counts as a secret.  Without them, findings
    are labelled as ``candidates`` says.  ``known`` is a finding's label, and
    where ``held_out`` is true the forest has not seen it: compare the two columns
    with ``score`` there to see how good the forest is.

    The dictionary counts the words of all documents.  The forest learns from
    the labelled findings of all documents, about ``most_labelled`` of each
    label at most, so rare secrets are all learnt from.  Null and empty texts
    have no candidates; repeated rows repeat theirs.
    """
    bound_batches(docs.sparkSession)
    found = candidates(docs, common_words(docs, text, most_words), key, text)
    features = len(FEATURES) - LABELLING
    if labels is not None:
        judged = labels.groupBy(F.col(key).alias("judged"), F.col("start").alias("from"), F.col("end").alias("to")) \
            .agg(F.max("is_secret").alias("is_secret"))
        same = F.col(key).eqNullSafe(F.col("judged")) & (F.col("start") == F.col("from")) & (F.col("end") == F.col("to"))
        found = found.drop("known").join(judged, same, "left").drop("judged", "from", "to") \
            .withColumnRenamed("is_secret", "known")
        features = len(FEATURES)
    kept_back = F.pmod(F.xxhash64(F.lit(HELD_OUT), key, "text_hash", "start"), F.lit(HELD_OUT)) == 0
    found = found.withColumn("held_out", F.col("known").isNotNull() & kept_back).checkpoint()
    taught = labelled_findings(found.filter("not held_out"), key, most_labelled)
    return scored(found, train_forest(taught, features))


def redacted(text: Column, spans: Column, put: str = "[secret]") -> Column:
    """A text with ``put`` in place of each of its ``spans`` (start, end); one inside another goes with it."""
    outer = F.filter(spans, lambda span: ~F.exists(spans, lambda other: (
        (other["start"] <= span["start"]) & (other["end"] >= span["end"]) & (other != span))))
    return F.aggregate(F.sort_array(outer, asc=False), text, lambda done, span: F.concat(
        F.substring(done, F.lit(1), span["start"]), F.lit(put),
        F.substring(done, span["end"] + 1, F.length(done))))
