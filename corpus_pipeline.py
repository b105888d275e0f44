"""From a raw corpus to token ids: five stages, each written to Parquet before the next reads it.

Every stage takes ``(spark, docs, root)``, where ``root`` is the corpus folder,
and gives the documents that go on, in the columns they came with.  The last
one gives their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import bpe, decontaminate, near_duplicates, quality, secrets
from vitrina.llm.ftrl import labelled_sample
from vitrina.llm.joins import narrow
from vitrina.session import work_folder


def _is(docs: DataFrame, found: DataFrame) -> Column:
    """Whether a document is the one of a finding (doc_id, text_hash); ids may be null or shared by several texts."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents without the found ones."""
    gone = narrow(found.select("doc_id", "text_hash").distinct())
    return docs.join(gone, _is(docs, gone), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects; without labels all stay."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    weights = quality.train_quality(labelled_sample(docs, labels, "doc_id", "text", "quality", 20_000))
    return docs.filter(quality.quality_score(F.col("text"), weights) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of rows repeated exactly."""
    found = near_duplicates.near_duplicates(docs).select("doc_id", "text_hash", "kept").checkpoint()
    left = _without(docs, found.filter(~F.col("kept")))
    repeated = found.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, decontaminate.contamination(docs, benchmark).filter("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars``, if there is one, counts the new text."""
    found = narrow(secrets.find_secrets(docs).filter("score >= 0.5").select("doc_id", "text_hash", "start", "end")
                   .distinct().groupBy("doc_id", "text_hash")
                   .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    changed = found["spans"].isNotNull()
    text = F.when(changed, secrets.redacted(docs["text"], found["spans"])).otherwise(docs["text"])
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(docs["n_chars"])} \
        if "n_chars" in docs.columns else {"text": text}
    return docs.join(found, _is(docs, found), "left").select(
        *(new.get(c, docs[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Byte-pair ids of every document (doc_id, ids)."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return bpe.encode(docs, "doc_id", "text", file.read())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
