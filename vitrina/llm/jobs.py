"""The operators applied to the tables of a corpus folder.

Every job takes ``(spark, root)`` and reads whole tables: ``documents``,
``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``,
each ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import bpe, chat, decontaminate, divergence, mixing
from vitrina.llm import near_duplicates as near
from vitrina.llm import nearest, quality, resampling, secrets, token_files, toxicity, warc
from vitrina.llm.ftrl import labelled_sample
from vitrina.session import work_folder

#: The text classifiers learn from at most this many labelled documents.
MOST_LABELLED = 20_000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate component (three-word shingles, similarity 0.85 or more)."""
    return near.near_duplicates(_table(spark, root, "documents"), percent=85, width=3).drop("text_hash")


def _tokenizer(name: str, folder: str | None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which of a number of folds a document is in, by the checksum of its id (null counts as empty)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; a quarter of the labels is held out for checks of the model."""
    docs, held_out = _table(spark, root, "documents"), _fold(4) == 2
    sample = labelled_sample(docs, _table(spark, root, "labels").filter(~held_out), "doc_id", "text",
                             "quality", MOST_LABELLED)
    score = quality.quality_score(F.col("text"), quality.train_quality(sample))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity and its offending sentences; a fifth of the labels is held out."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    sample = labelled_sample(docs, _table(spark, root, "labels").filter(~held_out), "doc_id", "text",
                             "toxic", MOST_LABELLED)
    found = toxicity.toxicity(F.col("text"), toxicity.train_toxicity(sample))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.sentences").alias("sentences"))


def document_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and the digest of the text they decode to."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        definition = file.read()
    encoded = bpe.encode(_table(spark, root, "documents"), "doc_id", "text", definition)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), definition), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to token files and report on each document as read back from them."""
    with open(_tokenizer("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        definition = file.read()
    folder = work_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, definition, end=2)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    found = decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and report on each capture as read back from them."""
    folder = work_folder(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), folder)
    found = warc.captures(warc.read_warc(spark, folder, payloads=False).checkpoint())
    return found.select(
        F.col("metadata.fields")["source-key"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        F.col("refers_to_metadata.fields")["source-key"].cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training example for each of its speakers."""
    return chat.perspectives(_table(spark, root, "conversations"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the probability that it is one.

    ``known`` and ``held_out`` let a reader check the forest on labels it has not seen.
    """
    found = secrets.find_secrets(_table(spark, root, "documents"))
    return found.select("doc_id", "start", "end", "score", (F.col("score") >= 0.5).alias("is_secret"), "known", "held_out")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), longest=1)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, root, "documents")
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source")).collect()
    mixture = mixing.mix(docs, dict(zip([row["source"] for row in sources], cycle((5, 2, 1)))))
    taken = mixture.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mixture.documents.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """What sets each source of a language apart: its distance from the others, and its outstanding terms."""
    return divergence.source_divergence(_table(spark, root, "documents"))
