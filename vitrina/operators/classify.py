"""Category classifier for products: name, manufacturer and description to category.

A Spark ML pipeline (tokenize, hash term counts, multinomial naive Bayes)
trained on products whose page names their category.  Training is one
distributed aggregation of term counts per category; the model is
``categories x features`` numbers, kept small by hashing words into a fixed
number of features.  Products are split into training and held-out sets by a
hash of their id, so the split is stable across runs and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.feed import category_products


def labelled_products(product: DataFrame, page: DataFrame, category: DataFrame) -> DataFrame:
    """(product_id, category, text, held_out) for products whose category is known."""
    known = category.select(F.col("id").alias("category_id")).distinct()
    prods = category_products(product.select("id", "page_id", "name", "manufacturer",
                                             "description_text"), page) \
        .join(known, "category_id", "left_semi")
    return labelled_texts(prods)


def labelled_texts(products: DataFrame) -> DataFrame:
    """(product_id, category, text, held_out) of products that name their ``category_id`` themselves."""
    text = F.concat_ws(" ", "name", "manufacturer", "manufacturer", "description_text")
    held_out = F.pmod(F.xxhash64(F.lit("split"), F.col("id")), F.lit(5)) == 0
    return products.select(F.col("id").alias("product_id"),
                           F.col("category_id").cast("string").alias("category"),
                           text.alias("text"), held_out.alias("held_out"))


def category_pipeline(features: int = 1 << 15, smoothing: float = 0.1) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=smoothing),
    ])


def train_and_predict(data: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; predict every product.

    Returns the model and (product_id, category_id, predicted_category_id,
    held_out, correct).
    """
    model = category_pipeline().fit(data.filter(~F.col("held_out")))
    labels = model.stages[0].labels
    scored = model.transform(data)
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels) \
        .transform(scored)
    out = scored.select(
        "product_id", F.col("category").cast("bigint").alias("category_id"),
        F.col("predicted").cast("bigint").alias("predicted_category_id"), "held_out")
    return model, out.withColumn("correct", F.col("category_id") == F.col("predicted_category_id"))
