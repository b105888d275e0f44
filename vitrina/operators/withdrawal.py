"""Withdraw products whose page the source shop has dropped.

A dropped page is still answered, by a complete document that shows no
product.  Documents that break off without showing one say nothing, so a failed
fetch never takes a product out of the catalog.  Only documents fetched since
a product was last written are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators import extract, feed
from vitrina.session import bound_batches, checkpoint_root

#: End of a complete document.
COMPLETE = r"(?iU)</html>\s*\z"


def withdrawn_products(page: DataFrame, product: DataFrame, size: DataFrame, snapshot: DataFrame,
                       profile: extract.ShopProfile = extract.DEFAULT_PROFILE) -> DataFrame:
    """(id, page_id, category_id, url, gone_since, orderable) of products whose page is gone.

    A page is gone if it was fetched complete and without a product since the
    product was last written, and never with one since then; of two fetches at one
    moment the one with a product counts.  ``gone_since`` is the first such fetch,
    ``orderable`` lists the labels that could be ordered until now.  Products
    whose catalog page is missing have no ``category_id``.
    """
    checkpoint_root(product.sparkSession)
    bound_batches(product.sparkSession)
    owned = product.select("id", "page_id", "url", F.coalesce("updated_at", "created_at").alias("written"))
    oldest = owned.groupBy("url").agg(F.min("written").alias("oldest"))
    fetches = snapshot.filter("html IS NOT NULL").join(oldest, "url").filter("fetched_at > oldest").select(
        "url", "fetched_at", extract.shows_product("html", profile).alias("ready"),
        F.col("html").rlike(COMPLETE).alias("complete")).checkpoint()
    shown = fetches.filter("ready").groupBy("url").agg(F.max("fetched_at").alias("shown"))
    gone = fetches.filter("complete AND NOT ready").select("url", "fetched_at").distinct().join(shown, "url", "left") \
        .filter("shown IS NULL OR fetched_at > shown").select("url", "fetched_at")
    # A url has one product per category at most, so this join stays small for pages fetched very often.
    since = owned.join(gone, "url").filter("fetched_at > written").groupBy("id", "page_id", "url") \
        .agg(F.min("fetched_at").alias("gone_since")).checkpoint()
    orderable = size.filter("available").join(since.select(F.col("id").alias("product_id")), "product_id", "left_semi") \
        .groupBy(F.col("product_id").alias("id")).agg(F.sort_array(F.collect_set("value")).alias("orderable"))
    return since.join(page.select(F.col("id").alias("page_id"), "category_id"), "page_id", "left") \
        .join(orderable, "id", "left").select(
            "id", "page_id", "category_id", "url", "gone_since",
            F.coalesce("orderable", F.array().cast("array<string>")).alias("orderable"))


def without_withdrawn(page: DataFrame, product: DataFrame, size: DataFrame, withdrawn: DataFrame) -> dict[str, DataFrame]:
    """The catalog tables without the withdrawn products and their sizes.

    Their pages are pending again, so that a product that comes back is stored anew.
    """
    ids = withdrawn.select("id")
    opened = withdrawn.select(F.col("page_id").alias("id")).distinct().withColumn("_opened", F.lit(True))
    pages = page.join(opened, "id", "left")
    return {
        "page": pages.select(*[(F.col(c) & F.col("_opened").isNull()).alias(c) if c == "is_done" else c for c in page.columns]),
        "product": product.join(ids, "id", "left_anti"),
        "size": size.join(ids.withColumnRenamed("id", "product_id"), "product_id", "left_anti").select(*size.columns)}


def last_feed(page: DataFrame, product: DataFrame, size: DataFrame, withdrawn: DataFrame, gender: str, course: float,
              margin: float) -> DataFrame:
    """The shop feed of the withdrawn products with no stock left, which takes them off sale.

    Products without a catalog page were in no feed before and aren't in this one.
    """
    facts = feed.product_facts(product.join(withdrawn.select("id"), "id", "left_semi"), page, size, course, margin)
    sold_out = facts.withColumns({
        "stock": F.lit(0).cast("bigint"),
        "sizes": F.transform("sizes", lambda s: s.withField("available", F.lit(False)))})
    return feed.feed_union(feed.preamble_rows(facts.select(F.col("category_id").alias("id")).distinct()),
                           feed.product_feed_rows(sold_out, gender))
