"""Thin out stored fetches without changing what is read from them.

A fetch is needed if it is the newest of its URL, or if the price or a size's
availability changed with it.  Which ones that are is decided on narrow rows: a
fetch is known by its address (file and row in it) and by its place among
fetches of the same URL at the same time.  Only where such fetches differ
are their texts compared, and only the kept documents are read at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.prices import clean_price
from vitrina.operators import extract, history
from vitrina.schemas import TEXT_LIMIT
from vitrina.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADDRESS = ("file", "row")


def _located(snapshot: DataFrame) -> DataFrame:
    """Usable fetches with their addresses."""
    return snapshot.filter(F.col("html").isNotNull()).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _placed(fetches: DataFrame) -> DataFrame:
    """(url, fetched_at, file, row, place): later places have the greater html, then html_after_click (null lowest).

    Exact copies share a place.
    """
    moment = ["url", "fetched_at"]
    digest = F.concat_ws("/", F.sha1("html"), F.coalesce(F.sha1("html_after_click"), F.lit("none")))
    rows = fetches.select(*moment, *ADDRESS, digest.alias("digest")).checkpoint()
    several = rows.groupBy(*moment).agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a != b")
    texts = Window.partitionBy(*moment).orderBy("html", F.asc_nulls_first("html_after_click"))
    places = fetches.join(several.select(*moment), moment, "left_semi").select(*ADDRESS, F.dense_rank().over(texts).alias("place"))
    return rows.drop("digest").join(places, [*ADDRESS], "left").na.fill(0, ["place"]).checkpoint()


def _parse(profile: extract.ShopProfile):
    products = extract._product_batches(profile)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = next(products(iter([batch])))
            yield found.assign(file=batch["file"].values, row=batch["row"].values)
    return run


def needed_fetches(snapshot: DataFrame, page: DataFrame,
                   profile: extract.ShopProfile = extract.DEFAULT_PROFILE) -> DataFrame:
    """(url, fetched_at, latest, price, availability, file, row) of every fetch that is still needed.

    ``latest`` marks the newest fetch of a URL, ``price`` one with which the price
    of a product page changes and ``availability`` one with which a size's
    availability does.  Of exact copies one is needed; failed fetches never are.
    ``snapshot`` has to be read from Parquet files.
    """
    checkpoint_root(snapshot.sparkSession)
    fetches = _located(snapshot)
    placed = _placed(fetches)
    newest = placed.groupBy("url").agg(F.max(F.struct("fetched_at", "place", *ADDRESS)).alias("last")) \
        .select("url", "last.*", F.lit(True).alias("latest")).drop("place")

    docs = fetches.join(page.select("url").distinct(), "url", "left_semi").select(
        "url", "html", F.lit(None).cast("string").alias("html_after_click"), *ADDRESS)
    parsed = extract.parse_pages(docs, _parse(profile), extract.PRODUCT_FIELDS + ", file string, row long")
    ready = extract.ready_products(parsed).select(
        *ADDRESS, F.substring(clean_price("price_text"), 1, TEXT_LIMIT).alias("price_cleaned"), "size_labels", "disabled_labels")
    shown = placed.join(ready, [*ADDRESS]).groupBy("url", "fetched_at").agg(F.max(F.struct(
        "place", *ADDRESS, "price_cleaned", "size_labels", "disabled_labels")).alias("best")) \
        .select("url", "fetched_at", "best.*").checkpoint()

    moment = ["url", "fetched_at"]
    price = history.price_history(shown).select(*moment, F.lit(True).alias("price"))
    availability = history.availability_history(shown).select(*moment).distinct() \
        .withColumn("availability", F.lit(True))
    changed = shown.select(*moment, *ADDRESS).join(price, moment, "left").join(availability, moment, "left") \
        .filter("price or availability")
    flags = ("latest", "price", "availability")
    return newest.unionByName(changed, allowMissingColumns=True).groupBy(*moment, *ADDRESS).agg(
        *[F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in flags]).select(*moment, *flags, *ADDRESS)


def kept_fetches(snapshot: DataFrame, needed: DataFrame) -> DataFrame:
    """The needed rows of ``snapshot`` with all their columns."""
    return _located(snapshot).join(needed.select(*ADDRESS), [*ADDRESS], "left_semi").select(snapshot.columns)
