"""Refresh finished products from newer fetches, and tell what an import has to change.

The change set compares two versions of product and size, and only for products
that a newer fetch rewrote.  It also says which products the next import needs,
so an update of the shop carries those and no others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.prices import convert_price
from vitrina.operators import extract, feed, merge, snapshots
from vitrina.operators.history import COMPARED
from vitrina.session import checkpoint_root


@dataclass
class Refreshed:
    """Next product and size tables, and (id) of the products that were rewritten."""

    product: DataFrame
    size: DataFrame
    ids: DataFrame


def refresh_products(page: DataFrame, product: DataFrame, size: DataFrame, snapshot: DataFrame, now: dt.datetime,
                     profile: extract.ShopProfile = extract.DEFAULT_PROFILE) -> Refreshed:
    """Rewrite finished products whose page was fetched, and is ready, since they were last written.

    Their sizes are merged; labels that the page no longer lists stay as they are.
    All other products keep every value.  Only newer pages are parsed.
    """
    checkpoint_root(page.sparkSession)
    written = F.coalesce("updated_at", "created_at")
    owned = product.filter("is_done").select("id", "page_id", F.col("url").alias("product_url"), written.alias("written")) \
        .join(page.select(F.col("id").alias("page_id"), "url"), "page_id")
    oldest = owned.groupBy("url").agg(F.min("written").alias("written"))
    docs = snapshots.latest_for(snapshot, owned.select("url")).join(oldest, "url") \
        .filter(F.col("fetched_at") > F.col("written")).drop("written", "fetches").checkpoint()
    records = extract.ready_products(extract.extract_product(docs, profile)) \
        .join(docs.select("url", "fetched_at"), "url")
    fresh = owned.join(records, "url").filter(F.col("fetched_at") > F.col("written")).checkpoint()

    keys = ["page_id", F.col("product_url").alias("url")]
    table = merge.product_upsert(product, fresh.select(*keys, *merge.PRODUCT_CONTENT), now).checkpoint()
    labels = extract.size_labels(fresh.select("url", "ready", "size_labels", "disabled_labels").dropDuplicates(["url"])) \
        .join(fresh.select("url", "page_id", "product_url"), "url").select(*keys, "value", "available")
    return Refreshed(table, merge.size_upsert(size, table, labels).checkpoint(), fresh.select("id"))


def _listed(condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col("value"))))


def change_set(page: DataFrame, product: DataFrame, size: DataFrame, new: Refreshed, course: float,
               margin: float) -> DataFrame:
    """One row per refreshed product that an import has to change.

    ``changed`` lists its fields with a new value, ``added`` its new size labels, and
    ``restocked`` and ``sold_out`` those that became or ceased to be orderable; a
    label stored twice is orderable if one row is.  Prices are export prices.
    """
    before, after = (table.join(new.ids, "id", "left_semi") for table in (product, new.product))
    after = after.select("id", *[F.col(c).alias(f"new_{c}") for c in COMPARED])
    names = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in COMPARED])))
    fields = before.join(after, "id").join(page.select(F.col("id").alias("page_id"), "category_id"), "page_id").select(
        "id", "category_id", names.alias("changed"),
        convert_price("price_cleaned", course, margin)[0].alias("price_before"),
        convert_price("new_price_cleaned", course, margin)[0].alias("price_after"))

    def sizes(table: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        own = table.join(new.ids.withColumnRenamed("id", "product_id"), "product_id", "left_semi")
        stock = feed.sizes_per_product(own).select(F.col("product_id").alias("id"), F.col("sizes").alias(f"sizes_{name}"))
        return stock, own.groupBy(F.col("product_id").alias("id"), "value").agg(F.max("available").alias(name))

    (stock_before, labels_before), (stock_after, labels_after) = sizes(size, "before"), sizes(new.size, "after")
    labels = labels_after.join(labels_before, ["id", "value"], "left").groupBy("id").agg(
        _listed(F.col("before").isNull()).alias("added"), _listed(~F.col("before") & F.col("after")).alias("restocked"),
        _listed(F.col("before") & ~F.col("after")).alias("sold_out"))
    lists = ["changed", "added", "restocked", "sold_out"]
    rows = fields.join(stock_before, "id", "left").join(stock_after, "id", "left").join(labels, "id", "left")
    return rows.select(
        "id", "category_id", "changed", "price_before", "price_after",
        feed.product_stock(F.col("sizes_before")).alias("stock_before"),
        feed.product_stock(F.col("sizes_after")).alias("stock_after"),
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists[1:]]) \
        .filter(" or ".join(f"size({name}) > 0" for name in lists))


def partial_feed(page: DataFrame, product: DataFrame, size: DataFrame, ids: DataFrame, gender: str, course: float,
                 margin: float) -> DataFrame:
    """The shop feed of some products (id) only, with the preamble of their categories."""
    facts = feed.product_facts(product.join(ids.select("id"), "id", "left_semi"), page, size, course, margin)
    categories = facts.select(F.col("category_id").alias("id")).distinct()
    return feed.feed_union(feed.preamble_rows(categories), feed.product_feed_rows(facts, gender))
