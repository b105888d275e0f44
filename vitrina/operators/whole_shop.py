"""One import for the whole target shop: its category tree, and every product once.

The feeds of single categories repeat a product in each category that lists it,
and leave the importer's category rows to be filled in by hand.  Here a product
stands under one category, and every category has its row with name and link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators import feed, reports
from vitrina.operators.ids import assign_ids


def order_keys() -> dict[str, Column]:
    """What import rows are ordered by: crumb by crumb, then product and row; nulls come first."""
    return {"_crumbs": F.split("path", ",", -1), "_product": F.col("product_id"), "_row": F.col("row_seq")}


def listed_products(category: DataFrame, page: DataFrame, product: DataFrame) -> DataFrame:
    """(id, category_id, path): for every url the one product that is imported.

    Products of titled categories come first, then those of higher priority, then
    the smallest ids.  ``path`` is the category's title, null without one.
    """
    categories = category.select(F.col("id").alias("category_id"), (-F.col("priority").cast("int")).alias("rank"),
                                 F.when(F.col("title") != "", F.col("title")).alias("path"))
    rows = product.select("id", "page_id", "url") \
        .join(page.select(F.col("id").alias("page_id"), "category_id"), "page_id").join(categories, "category_id")
    best = F.min(F.struct(F.col("path").isNull().alias("untitled"), "rank", "category_id", "id", "path"))
    return rows.groupBy("url").agg(best.alias("best")).select("best.id", "best.category_id", "best.path")


def category_rows(category: DataFrame) -> DataFrame:
    """(path, name, storefront_url) of every node of the category tree.

    The link is the path in lower case with hyphens for all but letters and digits.
    Of several paths with the same link, all but the first get a suffix.
    """
    slug = F.transform(F.split("path", ",", -1), lambda crumb: F.btrim(
        F.regexp_replace(F.lower(crumb), r"[^\p{L}\p{Nd}]+", "-"), F.lit("-")))
    nodes = reports.category_hierarchy(category).select("path", F.array_join(slug, "/").alias("link"))
    first = nodes.groupBy("link").agg(F.min("path").alias("first"))
    suffix = F.when(F.col("path") == F.col("first"), "").otherwise(F.concat(F.lit("-"), F.lower(F.hex(F.xxhash64("path")))))
    return nodes.join(first, "link").select(
        "path", F.element_at(F.split("path", ",", -1), -1).alias("name"), F.concat("link", suffix).alias("storefront_url"))


def import_rows(category: DataFrame, page: DataFrame, product: DataFrame, size: DataFrame, gender: str, course: float,
                margin: float) -> DataFrame:
    """(path, product_id, row_seq, blank) and the feed's columns of every row of the import.

    Category rows have no ``product_id``; ``blank`` marks the empty row after each product.
    """
    listed = product.join(listed_products(category, page, product), "id")
    facts = feed.facts_of(listed, size, course, margin, ("path",), by_size_id=True) \
        .withColumn("last", F.greatest(F.size("sizes"), F.lit(1)) + 1)
    products = feed.product_feed_rows(facts, gender, ("path", "last")).select(
        "path", "product_id", "row_seq", (F.col("row_seq") == F.col("last")).alias("blank"), *feed.FEED_COLUMNS)
    nodes = category_rows(category).select(
        "path", F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("row_seq"),
        F.lit(False).alias("blank"),
        *[c if c in ("name", "storefront_url") else F.lit("").alias(c) for c in feed.FEED_COLUMNS])
    return nodes.unionByName(products)


def numbered_rows(rows: DataFrame) -> DataFrame:
    """The main values of all import rows but the empty ones, with their ``position`` in the import."""
    keys = order_keys()
    values = ["path", "product_id", "row_seq", "name", "sku_name", "price",
              F.when(F.col("product_id").isNotNull(), F.col("in_stock").try_cast("bigint")).alias("stock"), "color", "size"]
    numbered = assign_ids(rows.filter("NOT blank").select(*values).withColumns(keys), list(keys), 0, "position")
    return numbered.select("position", *[c for c in numbered.columns if c not in keys and c != "position"])


def whole_shop_import_sql(price_sql: str) -> str:
    """Reference SQL of the numbered rows; ``price_sql`` reprices ``p.price_cleaned``."""
    return f"""
WITH listed AS (
  SELECT p.id AS product_id, nullif(c.title, '') AS path,
         row_number() OVER (PARTITION BY p.url ORDER BY c.title = '', c.priority DESC, c.id, p.id) AS choice
  FROM product p JOIN page g ON g.id = p.page_id JOIN category c ON c.id = g.category_id),
parents AS ({feed.feed_parent_rows_sql(price_sql, '')}),
variants AS ({feed.feed_variant_rows_sql(price_sql)}),
nodes AS ({reports.CATEGORY_HIERARCHY_SQL}),
rows AS (
  SELECT path, CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS INTEGER) AS row_seq, string_split(path, ',')[-1] AS name,
         '' AS sku_name, '' AS price, CAST(NULL AS BIGINT) AS stock, '' AS color, '' AS size
  FROM nodes
  UNION ALL SELECT path, product_id, 0, name, '', price, stock, color, size
  FROM listed JOIN parents USING (product_id) WHERE choice = 1
  UNION ALL SELECT path, product_id, v.row_seq, p.name, v.sku_name, v.price, v.stock, v.color, v.size
  FROM listed JOIN parents p USING (product_id) JOIN variants v USING (product_id) WHERE choice = 1)
SELECT row_number() OVER (ORDER BY string_split(path, ',') NULLS FIRST, product_id NULLS FIRST, row_seq) AS position, *
FROM rows
"""
