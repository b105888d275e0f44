"""Typed schemas of the catalog tables and their inputs.

The four catalog tables follow the shop crawler's relational schema
(``category 1-N page 1-N product 1-N size``).  ``snapshot`` holds stored
fetches of shop pages; the three request tables hold what users submitted.
Reading with a declared schema avoids inference and fixes column order.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


CATEGORY = _struct(
    ("id", LongType), ("url", StringType), ("created_at", TimestampType),
    ("updated_at", TimestampType), ("is_done", BooleanType), ("retry", ShortType),
    ("title", StringType), ("priority", ShortType), ("last_page", IntegerType))

PAGE = _struct(
    ("id", LongType), ("url", StringType), ("created_at", TimestampType),
    ("updated_at", TimestampType), ("is_done", BooleanType),
    ("category_id", LongType), ("retry", ShortType))

PRODUCT = _struct(
    ("id", LongType), ("page_id", LongType), ("url", StringType),
    ("name_url", StringType), ("back_picture", StringType), ("colors", StringType),
    ("description_html", StringType), ("description_text", StringType),
    ("front_picture", StringType), ("manufacturer", StringType), ("name", StringType),
    ("price_cleaned", StringType), ("is_done", BooleanType), ("retry", ShortType),
    ("created_at", TimestampType), ("updated_at", TimestampType))

SIZE = _struct(
    ("id", LongType), ("product_id", LongType), ("available", BooleanType),
    ("value", StringType))

SNAPSHOT = _struct(
    ("url", StringType), ("html", StringType), ("html_after_click", StringType),
    ("fetched_at", TimestampType))

CRAWL_REQUEST = _struct(("submitted_at", TimestampType), ("url", StringType))

FEED_REQUEST = _struct(
    ("requested_at", TimestampType), ("category_id", LongType), ("gender", StringType),
    ("course", StringType), ("margin", StringType))

REMOVAL_REQUEST = _struct(("requested_at", TimestampType), ("category_id", LongType))

TABLES: dict[str, StructType] = {
    "category": CATEGORY,
    "page": PAGE,
    "product": PRODUCT,
    "size": SIZE,
    "snapshot": SNAPSHOT,
    "crawl_request": CRAWL_REQUEST,
    "feed_request": FEED_REQUEST,
    "removal_request": REMOVAL_REQUEST,
}

CATALOG_TABLES = ("category", "page", "product", "size")

# Text columns limited to 2,044 characters by the source schema (varchar(2044)).
LIMITED_TEXT = {
    "category": ("url", "title"),
    "page": ("url",),
    "product": ("url", "name_url", "back_picture", "colors", "front_picture",
                "manufacturer", "name", "price_cleaned"),
    "size": ("value",),
}
TEXT_LIMIT = 2044
DESCRIPTION_LIMIT = 5000
