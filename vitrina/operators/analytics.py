"""Catalog analytics, crawl frontier and request parsing.

All of these are joins along the catalog chain (size -> product -> page) and
grouped aggregates with map-side partial aggregation, so hot groups (a
manufacturer or category holding a large share of rows) are pre-counted in
every task before the shuffle.  Size facts are reduced to one row per product
before they meet the product table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.prices import (EURO, ROUBLE, convert_price, converted_value,
                                      is_convertible, parse_form_number)
from vitrina.operators.feed import category_products

# Decimal pattern and Unicode white space as written in the reference SQL below.
_DUCK_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]"
_DUCK_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _duck_number(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^{_DUCK_SPACE}+|{_DUCK_SPACE}+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, '{_DUCK_DECIMAL}') "
            f"AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END")


def _duck_converted(course: float | str, margin: float | str) -> str:
    euro = _duck_number("trim(price_cleaned, '€')")
    rouble = _duck_number("trim(price_cleaned, 'руб.')")
    return (f"CASE WHEN contains(price_cleaned, '€') THEN ceil({euro} * {course} + {margin}) "
            f"WHEN contains(price_cleaned, 'руб.') THEN ceil({rouble} + {margin}) END")


# -- prices -------------------------------------------------------------------

def product_price_conversion(product: DataFrame, course: float = 1.0,
                             margin: float = 0.0) -> DataFrame:
    price, error = convert_price("price_cleaned", course, margin)
    return product.select("id", "price_cleaned", price.alias("price"), error.alias("price_error"))


def export_price_sql(course: float | str, margin: float | str, column: str = "price_cleaned") -> str:
    """SQL expression of the export price text of one stored price."""
    value = _duck_converted(course, margin).replace("price_cleaned", column)
    return (f"CASE WHEN NOT (contains({column}, '€') OR contains({column}, 'руб.')) THEN {column} "
            f"WHEN ({value}) IS NULL THEN '' ELSE CAST(CAST({value} AS BIGINT) AS VARCHAR) END")


def price_error_sql(course: float | str, margin: float | str, column: str = "price_cleaned") -> str:
    """SQL expression: true when a euro or rouble price cannot be repriced."""
    value = _duck_converted(course, margin).replace("price_cleaned", column)
    return (f"coalesce((contains({column}, '€') OR contains({column}, 'руб.')) "
            f"AND ({value}) IS NULL, false)")


def product_price_conversion_sql(course: float, margin: float) -> str:
    value = _duck_converted(course, margin)
    return f"""
SELECT id, price_cleaned,
       CASE WHEN NOT (contains(price_cleaned, '€') OR contains(price_cleaned, 'руб.')) THEN price_cleaned
            WHEN ({value}) IS NULL THEN ''
            ELSE CAST(CAST({value} AS BIGINT) AS VARCHAR) END AS price,
       coalesce((contains(price_cleaned, '€') OR contains(price_cleaned, 'руб.')) AND ({value}) IS NULL, false)
         AS price_error
FROM product
"""


def _converted_products(product: DataFrame, page: DataFrame, course: float,
                        margin: float) -> DataFrame:
    prods = category_products(product.select("id", "page_id", "price_cleaned"), page)
    value = converted_value("price_cleaned", course, margin)
    return prods.select("category_id", value.alias("value")).filter(F.col("value").isNotNull())


def price_stats_by_category(product: DataFrame, page: DataFrame, course: float = 1.0,
                            margin: float = 0.0) -> DataFrame:
    """Range and mean of the rouble export price per category (convertible prices only)."""
    prices = _converted_products(product, page, course, margin)
    return prices.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"), F.min("value").alias("min_price"),
        F.max("value").alias("max_price"), F.avg("value").alias("avg_price"))


def price_stats_by_category_sql(course: float, margin: float) -> str:
    value = _duck_converted(course, margin)
    return f"""
WITH v AS (SELECT g.category_id, CAST({value} AS DOUBLE) AS value
           FROM product JOIN page g ON g.id = product.page_id)
SELECT category_id, count(*) AS products, min(value) AS min_price, max(value) AS max_price,
       avg(value) AS avg_price
FROM v WHERE value IS NOT NULL GROUP BY category_id
"""


def approx_price_quantiles(product: DataFrame, page: DataFrame, course: float = 1.0,
                           margin: float = 0.0, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the export price per category.

    Uses mergeable quantile sketches (``percentile_approx``), so the work is
    one pass with partial aggregation; the rank error is about n/accuracy.
    """
    prices = _converted_products(product, page, course, margin)
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = prices.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"), q.alias("q"))
    return agg.select("category_id", "products", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


# -- product mix --------------------------------------------------------------

def currency_of(price: Column | str) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p.contains(EURO), "eur").when(p.contains(ROUBLE), "rub")
             .when(p == "", "empty").otherwise("other"))


def currency_mix(product: DataFrame, page: DataFrame) -> DataFrame:
    prods = category_products(product.select("page_id", "price_cleaned"), page)
    return prods.groupBy("category_id", currency_of("price_cleaned").alias("currency")) \
        .agg(F.count(F.lit(1)).alias("products"))


CURRENCY_MIX_SQL = """
SELECT g.category_id,
       CASE WHEN contains(price_cleaned, '€') THEN 'eur' WHEN contains(price_cleaned, 'руб.') THEN 'rub'
            WHEN price_cleaned = '' THEN 'empty' ELSE 'other' END AS currency,
       count(*) AS products
FROM product p JOIN page g ON g.id = p.page_id
GROUP BY ALL
"""


def _size_counts(size: DataFrame) -> DataFrame:
    return size.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_sizes"), F.count_if(F.col("available")).alias("n_available"))


def manufacturer_summary(product: DataFrame, page: DataFrame, size: DataFrame) -> DataFrame:
    prods = category_products(product.select("id", "page_id", "manufacturer"), page)
    with_sizes = prods.join(_size_counts(size).withColumnRenamed("product_id", "id"), "id", "left")
    agg = with_sizes.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("category_id").alias("categories"),
        F.coalesce(F.sum("n_sizes"), F.lit(0)).cast("bigint").alias("sizes"),
        F.coalesce(F.sum("n_available"), F.lit(0)).cast("bigint").alias("available"))
    return agg.select("manufacturer", "products", "categories", "sizes", "available",
                      F.when(F.col("sizes") > 0, F.col("available") / F.col("sizes"))
                      .cast("double").alias("share"))


MANUFACTURER_SUMMARY_SQL = """
WITH s AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE available) AS a
           FROM size GROUP BY product_id)
SELECT p.manufacturer, count(*) AS products, count(DISTINCT g.category_id) AS categories,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS sizes, CAST(coalesce(sum(s.a), 0) AS BIGINT) AS available,
       CASE WHEN coalesce(sum(s.n), 0) > 0 THEN CAST(sum(s.a) AS DOUBLE) / sum(s.n) END AS share
FROM product p JOIN page g ON g.id = p.page_id LEFT JOIN s ON s.product_id = p.id
GROUP BY p.manufacturer
"""


def top_manufacturers(product: DataFrame, page: DataFrame, k: int = 5) -> DataFrame:
    """The k manufacturers with most products per category; ties by name."""
    prods = category_products(product.select("page_id", "manufacturer"), page) \
        .filter(F.col("manufacturer") != "")
    counts = prods.groupBy("category_id", "manufacturer").agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("category_id").orderBy(F.desc("products"), F.asc("manufacturer"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category_id", F.col("rank").cast("int"), "manufacturer", "products")


TOP_MANUFACTURERS_SQL = """
WITH c AS (SELECT g.category_id, p.manufacturer, count(*) AS products
           FROM product p JOIN page g ON g.id = p.page_id WHERE p.manufacturer <> ''
           GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY products DESC, manufacturer) AS rank
           FROM c)
SELECT category_id, CAST(rank AS INTEGER) AS rank, manufacturer, products FROM r WHERE rank <= 5
"""


def size_availability_by_category(product: DataFrame, page: DataFrame,
                                  size: DataFrame) -> DataFrame:
    prods = category_products(product.select("id", "page_id"), page)
    rows = size.select("product_id", "value", "available").join(
        prods.select(F.col("id").alias("product_id"), "category_id"), "product_id")
    return rows.groupBy("category_id", "value").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if(F.col("available")).alias("available"))


SIZE_AVAILABILITY_BY_CATEGORY_SQL = """
SELECT g.category_id, s.value, count(*) AS offered, count(*) FILTER (WHERE s.available) AS available
FROM size s JOIN product p ON p.id = s.product_id JOIN page g ON g.id = p.page_id
GROUP BY ALL
"""


def approx_distinct_links(page: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product URLs per category (HyperLogLog++ sketches)."""
    return page.groupBy("category_id").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("urls"))


# -- frontier -----------------------------------------------------------------

def listing_pages(category: DataFrame) -> DataFrame:
    """Listing-page URLs of pending categories: pages 1..last_page.

    The URL is the category URL itself when there is one page, else the
    pagination prefix followed by the page number.
    """
    from vitrina.operators.reports import pending_filter
    todo = category.filter(pending_filter() & (F.col("last_page") >= 1))
    pages = todo.select(F.col("id").alias("category_id"), "url", "last_page",
                        F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page_no"))
    return pages.select(
        "category_id", F.col("page_no").cast("int"),
        F.when(F.col("last_page") == 1, F.col("url"))
        .otherwise(F.concat(F.col("url"), F.col("page_no").cast("string"))).alias("listing_url"))


LISTING_PAGES_SQL = """
SELECT c.id AS category_id, CAST(k.page_no AS INTEGER) AS page_no,
       CASE WHEN c.last_page = 1 THEN c.url ELSE c.url || CAST(k.page_no AS VARCHAR) END AS listing_url
FROM category c, LATERAL (SELECT unnest(range(1, c.last_page + 1)) AS page_no) k
WHERE (NOT c.is_done OR c.updated_at IS NULL) AND c.last_page >= 1
"""


def pending_pages(page: DataFrame) -> DataFrame:
    """(url, category_id, id) of pages not done: the product work queue."""
    return page.filter(~F.col("is_done")).select("url", "category_id", "id")


def product_price_errors(product: DataFrame, page: DataFrame, course: float = 1.0,
                         margin: float = 0.0) -> DataFrame:
    """Products whose euro or rouble price cannot be repriced, with their category."""
    _, error = convert_price("price_cleaned", course, margin)
    bad = product.select("id", "page_id", "url", "price_cleaned").filter(error)
    pages = page.select(F.col("id").alias("page_id"), "category_id")
    return bad.join(pages, "page_id", "left").select(
        F.col("id").alias("product_id"), "category_id", "url", "price_cleaned")


def product_price_errors_sql(course: float, margin: float) -> str:
    value = _duck_converted(course, margin)
    return f"""
SELECT p.id AS product_id, g.category_id, p.url, p.price_cleaned
FROM product p LEFT JOIN page g ON g.id = p.page_id
WHERE (contains(p.price_cleaned, '€') OR contains(p.price_cleaned, 'руб.')) AND ({value}) IS NULL
"""


def finished_keys(product: DataFrame) -> DataFrame:
    """(page_id, url) of finished products."""
    return product.filter(F.col("is_done")).select("page_id", "url").distinct()


def work_pages(page: DataFrame, product: DataFrame) -> DataFrame:
    """Pending pages whose product is not already stored finished."""
    pending = page.filter(~F.col("is_done"))
    done = finished_keys(product).withColumnRenamed("page_id", "id")
    return pending.join(done, ["id", "url"], "left_anti")


def product_frontier(page: DataFrame, product: DataFrame, snapshot: DataFrame) -> DataFrame:
    fetched = snapshot.filter(F.col("html").isNotNull()).select("url").distinct() \
        .withColumn("has_snapshot", F.lit(True))
    todo = work_pages(page, product).select("id", "url", "category_id")
    return todo.join(fetched, "url", "left").select(
        "id", "url", "category_id", F.coalesce("has_snapshot", F.lit(False)).alias("has_snapshot"))


PRODUCT_FRONTIER_SQL = """
SELECT g.id, g.url, g.category_id,
       EXISTS (SELECT 1 FROM snapshot s WHERE s.url = g.url AND s.html IS NOT NULL) AS has_snapshot
FROM page g
WHERE NOT g.is_done
  AND NOT EXISTS (SELECT 1 FROM product p WHERE p.is_done AND p.page_id = g.id AND p.url = g.url)
"""


def random_page_batch(page: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """A seeded random batch of pending pages (a distributed top-n on a hash)."""
    pending = page.filter(~F.col("is_done")).select("id", "url", "category_id")
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return pending.orderBy(key, F.col("id")).limit(n)


def stale_products(product: DataFrame, snapshot: DataFrame, now: dt.datetime,
                   days: int = 30) -> DataFrame:
    """Finished products not fetched successfully for ``days`` days (or never)."""
    last = snapshot.filter(F.col("html").isNotNull()).groupBy("url") \
        .agg(F.max("fetched_at").alias("last_fetched"))
    now_col = F.lit(now).cast("timestamp")
    joined = product.filter(F.col("is_done")).select("id", "url").join(last, "url", "left")
    cutoff = now_col - F.expr(f"INTERVAL {int(days)} DAYS")
    age = F.floor((F.unix_micros(now_col) - F.unix_micros("last_fetched")) / F.lit(86_400_000_000))
    return joined.filter(F.col("last_fetched").isNull() | (F.col("last_fetched") < cutoff)) \
        .select("id", "url", "last_fetched", age.cast("int").alias("days"))


def stale_products_sql(now: str, days: int = 30) -> str:
    return f"""
WITH last AS (SELECT url, max(fetched_at) AS last_fetched FROM snapshot WHERE html IS NOT NULL GROUP BY url)
SELECT p.id, p.url, l.last_fetched,
       CAST(floor((epoch_us(TIMESTAMPTZ '{now}') - epoch_us(l.last_fetched)) / 86400000000) AS INTEGER) AS days
FROM product p LEFT JOIN last l ON l.url = p.url
WHERE p.is_done AND (l.last_fetched IS NULL OR l.last_fetched < TIMESTAMPTZ '{now}' - INTERVAL {int(days)} DAY)
"""


def crawl_daily_counts(snapshot: DataFrame, page: DataFrame, category: DataFrame) -> DataFrame:
    """Fetches and failed fetches per UTC day and page kind."""
    product_urls = page.select("url").distinct().withColumn("_p", F.lit(True))
    category_urls = category.select("url").distinct().withColumn("_c", F.lit(True))
    # UTC calendar day, whatever the session time zone is.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000))
                                    .cast("int"))
    rows = snapshot.select("url", utc_day.alias("day"),
                           F.col("html").isNull().alias("failed"))
    kinds = rows.join(product_urls, "url", "left").join(category_urls, "url", "left")
    kind = F.when(F.col("_p"), "product").when(F.col("_c"), "category").otherwise("other")
    return kinds.groupBy("day", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failed"))


CRAWL_DAILY_COUNTS_SQL = """
SELECT CAST(s.fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN s.url IN (SELECT url FROM page) THEN 'product'
            WHEN s.url IN (SELECT url FROM category) THEN 'category' ELSE 'other' END AS kind,
       count(*) AS rows, count(*) FILTER (WHERE s.html IS NULL) AS failed
FROM snapshot s GROUP BY ALL
"""


# -- requests -----------------------------------------------------------------

def seed_acceptance(crawl_request: DataFrame, category: DataFrame) -> DataFrame:
    """Per submitted URL: submissions, accepted rows and whether it is already a category."""
    known = category.select("url").distinct().withColumn("known", F.lit(True))
    per_url = crawl_request.groupBy("url").agg(F.count(F.lit(1)).alias("submissions"))
    return per_url.join(known, "url", "left").select(
        "url", "submissions",
        F.when(F.col("url") != "", F.col("submissions")).otherwise(F.lit(0)).cast("bigint")
        .alias("accepted"),
        F.coalesce("known", F.lit(False)).alias("known"))


SEED_ACCEPTANCE_SQL = """
SELECT r.url, count(*) AS submissions,
       CAST(CASE WHEN r.url <> '' THEN count(*) ELSE 0 END AS BIGINT) AS accepted,
       r.url IN (SELECT url FROM category) AS known
FROM crawl_request r GROUP BY r.url
"""


def feed_request_params(feed_request: DataFrame, category: DataFrame) -> DataFrame:
    """Typed export-form values as numbers, with a flag for unusable ones."""
    known = category.select(F.col("id").alias("category_id")).distinct() \
        .withColumn("known", F.lit(True))
    course = parse_form_number("course", 1.0)
    margin = parse_form_number("margin", 0.0)
    parsed = feed_request.select("requested_at", "category_id", "gender",
                                 course.alias("course"), margin.alias("margin"))
    return parsed.join(known, "category_id", "left").select(
        "requested_at", "category_id", "gender", "course", "margin",
        (F.col("course").isNull() | F.col("margin").isNull()).alias("param_error"),
        F.coalesce("known", F.lit(False)).alias("known"))


def _duck_form(col: str, blank: float) -> str:
    trimmed = f"regexp_replace({col}, '^{_DUCK_SPACE}+|{_DUCK_SPACE}+$', '', 'g')"
    return f"CASE WHEN {trimmed} = '' THEN {blank} ELSE {_duck_number(col)} END"


FEED_REQUEST_PARAMS_SQL = f"""
SELECT requested_at, category_id, gender,
       {_duck_form('course', 1.0)} AS course, {_duck_form('margin', 0.0)} AS margin,
       ({_duck_form('course', 1.0)}) IS NULL OR ({_duck_form('margin', 0.0)}) IS NULL AS param_error,
       category_id IN (SELECT id FROM category) AS known
FROM feed_request
"""
