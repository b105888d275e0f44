"""Progress and category reports for the crawl monitor.

Progress joins every page to its products once and aggregates per category
with partial (map-side) aggregation, so a category holding a large share of
the pages costs no more than any other: each task pre-counts its rows before
the shuffle.  Category lists are ordered by crawl priority; the category table
is small by nature (one row per crawl start point), so numbering it with a
global window is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import progress_label, progress_pct
from vitrina.operators.ids import assign_ids


def page_products(page: DataFrame, product: DataFrame) -> DataFrame:
    """Every page with its products (page_id, category_id, product_done); pages
    without a product appear once with NULL."""
    pages = page.select(F.col("id").alias("page_id"), "category_id")
    products = product.select("page_id", F.col("is_done").alias("product_done"))
    return pages.join(products, "page_id", "left")


def done_count(page: DataFrame, product: DataFrame) -> DataFrame:
    """(category_id, done): finished products per category; categories with none are absent."""
    finished = product.filter(F.col("is_done")).select("page_id")
    pages = page.select(F.col("id").alias("page_id"), "category_id")
    return finished.join(pages, "page_id").groupBy("category_id") \
        .agg(F.count(F.lit(1)).alias("done"))


def total_count(page: DataFrame, product: DataFrame) -> DataFrame:
    """(category_id, total): page rows joined to their products, per category."""
    return page_products(page, product).groupBy("category_id") \
        .agg(F.count(F.lit(1)).alias("total"))


def category_progress(page: DataFrame, product: DataFrame) -> DataFrame:
    """(category_id, done, total, pct) for every category_id in ``page``.

    A page without product counts once; a page with k products counts k
    times; ``done`` counts joined rows whose product is finished.  Products
    whose page is missing are ignored.
    """
    joined = page_products(page, product)
    counts = joined.groupBy("category_id").agg(
        F.count_if(F.coalesce(F.col("product_done"), F.lit(False))).alias("done"),
        F.count(F.lit(1)).alias("total"))
    return counts.select("category_id", "done", "total",
                         progress_pct("done", "total").alias("pct"))


CATEGORY_PROGRESS_SQL = """
SELECT g.category_id,
       count(*) FILTER (WHERE coalesce(p.is_done, false)) AS done,
       count(*) AS total,
       CAST(round(CAST(count(*) FILTER (WHERE coalesce(p.is_done, false)) AS DOUBLE)
                  / count(*) * 100) AS INTEGER) AS pct
FROM page g LEFT JOIN product p ON p.page_id = g.id
GROUP BY g.category_id
"""


def status_json(progress: DataFrame) -> DataFrame:
    """The monitor's status document as one row with one JSON text.

    ``{"is_done": {id: done}, "all": {id: total}}`` with ids as decimal
    strings in ascending numeric order; categories with nothing done are left
    out of ``is_done``.  The input has one row per category, so the single
    document is as large as the category list and no larger.
    """
    entries = progress.select(
        F.struct("category_id", F.col("done")).alias("d"),
        F.struct("category_id", F.col("total")).alias("t"))
    agg = entries.agg(
        F.sort_array(F.collect_list(F.when(F.col("d.done") > 0, F.col("d")))).alias("d"),
        F.sort_array(F.collect_list("t")).alias("t"))

    def as_map(arr: str, value: str) -> F.Column:
        return F.map_from_entries(F.transform(
            F.col(arr), lambda e: F.struct(e["category_id"].cast("string").alias("k"),
                                           e[value].alias("v"))))

    doc = F.to_json(F.struct(as_map("d", "done").alias("is_done"),
                             as_map("t", "total").alias("all")))
    return agg.select(doc.alias("status"))


STATUS_JSON_SQL = f"""
WITH progress AS ({CATEGORY_PROGRESS_SQL})
SELECT '{{"is_done":{{' || coalesce(string_agg('"' || CAST(category_id AS VARCHAR) || '":' || CAST(done AS VARCHAR), ','
                                   ORDER BY category_id) FILTER (WHERE done > 0), '')
       || '}},"all":{{' || coalesce(string_agg('"' || CAST(category_id AS VARCHAR) || '":' || CAST(total AS VARCHAR), ','
                                   ORDER BY category_id), '') || '}}}}' AS status
FROM progress
"""


def _by_priority(rows: DataFrame) -> DataFrame:
    """Rows with their ``position`` by priority, highest first, ties by id.

    Numbered over ranges of the order, so that no task gets the whole table.
    """
    keyed = rows.withColumns({"_unset": F.col("priority").isNull(), "_lower": -F.col("priority").cast("int")})
    return assign_ids(keyed, ["_unset", "_lower", "id"], 0, "position") \
        .withColumn("position", F.col("position").cast("int")).drop("_unset", "_lower")


def category_list(category: DataFrame) -> DataFrame:
    """Categories by priority, highest first, ties by id: the crawl work order."""
    return _by_priority(category).select(
        "position", "id", "url", "title", "last_page", "created_at", "updated_at")


CATEGORY_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY priority DESC, id) AS INTEGER) AS position,
       id, url, title, last_page, created_at, updated_at
FROM category
"""


def pending_filter() -> F.Column:
    """Categories still to enrich or crawl: not done, or never updated."""
    return ~F.coalesce(F.col("is_done"), F.lit(False)) | F.col("updated_at").isNull()


def pending_categories(category: DataFrame) -> DataFrame:
    return _by_priority(category.filter(pending_filter())).select("position", "id", "url", "last_page")


PENDING_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY priority DESC, id) AS INTEGER) AS position,
       id, url, last_page
FROM category
WHERE NOT is_done OR updated_at IS NULL
"""


def category_dashboard(category: DataFrame, progress: DataFrame) -> DataFrame:
    """Monitor rows: each category with its counts, in crawl priority order."""
    joined = category.join(progress.withColumnRenamed("category_id", "id"), "id", "left")
    return _by_priority(joined).select(
        "position", "id", "url", "title", "last_page",
        "created_at", "updated_at",
        F.coalesce("done", F.lit(0)).cast("bigint").alias("done"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.when(F.coalesce(F.col("total"), F.lit(0)) > 0, F.col("pct")).cast("int").alias("pct"))


CATEGORY_DASHBOARD_SQL = f"""
WITH progress AS ({CATEGORY_PROGRESS_SQL})
SELECT CAST(row_number() OVER (ORDER BY c.priority DESC, c.id) AS INTEGER) AS position,
       c.id, c.url, c.title, c.last_page, c.created_at, c.updated_at,
       coalesce(p.done, 0) AS done, coalesce(p.total, 0) AS total, p.pct
FROM category c LEFT JOIN progress p ON p.category_id = c.id
"""


def exportable_categories(category: DataFrame, progress: DataFrame) -> DataFrame:
    """Categories with at least one finished product: the ones an export is offered for."""
    done = progress.filter(F.col("done") > 0).select(F.col("category_id").alias("id"), "done")
    return category.join(done, "id", "inner").select("id", "title", "done")


EXPORTABLE_CATEGORIES_SQL = f"""
WITH progress AS ({CATEGORY_PROGRESS_SQL})
SELECT c.id, c.title, p.done
FROM category c JOIN progress p ON p.category_id = c.id
WHERE p.done > 0
"""


def category_url_duplicates(category: DataFrame) -> DataFrame:
    """Start URLs held by two or more category rows (seeds submitted twice)."""
    return (category.groupBy("url")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"),
                 F.count(F.lit(1)).alias("categories"))
            .filter(F.col("categories") >= 2))


CATEGORY_URL_DUPLICATES_SQL = """
SELECT url, list_sort(list(id)) AS ids, count(*) AS categories
FROM category GROUP BY url HAVING count(*) >= 2
"""


def cross_listed_products(page: DataFrame) -> DataFrame:
    """Product URLs listed in two or more categories.

    Distinct (url, category_id) pairs are reduced first, so a URL repeated
    on many pages of one category never inflates the collected id list.
    """
    per_category = page.groupBy("url", "category_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_category.groupBy("url")
            .agg(F.sort_array(F.collect_list("category_id")).alias("categories"),
                 F.sum("n").alias("pages"))
            .filter(F.size("categories") >= 2)
            .select("url", "categories", F.col("pages").cast("bigint").alias("pages")))


CROSS_LISTED_PRODUCTS_SQL = """
SELECT url, list_sort(list(DISTINCT category_id)) AS categories, count(*) AS pages
FROM page GROUP BY url HAVING count(DISTINCT category_id) >= 2
"""


def category_hierarchy(category: DataFrame) -> DataFrame:
    """Tree of breadcrumb paths with the categories at and under each node.

    Each title of d crumbs yields its d prefixes; ``categories`` counts
    titles equal to the node's path and ``below`` those equal to it or under
    it.  A title contributes one row per prefix, so the work is linear in the
    total number of crumbs.
    """
    titled = category.filter(F.col("title") != "").select(
        F.split(F.col("title"), ",", -1).alias("crumbs"))
    nodes = titled.select(
        "crumbs", F.explode(F.sequence(F.lit(1), F.size("crumbs"))).alias("depth"))
    nodes = nodes.select(
        F.array_join(F.slice("crumbs", 1, F.col("depth")), ",").alias("path"),
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("depth") > 1,
               F.array_join(F.slice("crumbs", 1, F.col("depth") - 1), ",")).alias("parent"),
        (F.col("depth") == F.size("crumbs")).alias("exact"))
    return nodes.groupBy("path", "depth", "parent").agg(
        F.count_if("exact").alias("categories"), F.count(F.lit(1)).alias("below"))


CATEGORY_HIERARCHY_SQL = """
WITH t AS (SELECT string_split(title, ',') AS crumbs FROM category WHERE title <> ''),
     n AS (SELECT array_to_string(crumbs[1:d], ',') AS path, d AS depth,
                  CASE WHEN d > 1 THEN array_to_string(crumbs[1:d - 1], ',') END AS parent,
                  d = len(crumbs) AS exact
           FROM t, LATERAL (SELECT unnest(range(1, len(crumbs) + 1)) AS d))
SELECT path, CAST(depth AS INTEGER) AS depth, parent,
       count(*) FILTER (WHERE exact) AS categories, count(*) AS below
FROM n GROUP BY path, depth, parent
"""


def category_mark_done(category: DataFrame, page: DataFrame) -> DataFrame:
    """Marks a category done once any of its pages is done (opt-in rule)."""
    finished = page.filter(F.col("is_done")).select(F.col("category_id").alias("id")).distinct()
    marked = category.join(finished.withColumn("_any", F.lit(True)), "id", "left")
    return marked.select(
        "id", "url", "created_at", "updated_at",
        (F.coalesce(F.col("is_done"), F.lit(False)) | F.coalesce(F.col("_any"), F.lit(False))
         ).alias("is_done"),
        "retry", "title", "priority", "last_page")


CATEGORY_MARK_DONE_SQL = """
SELECT id, url, created_at, updated_at,
       is_done OR id IN (SELECT category_id FROM page WHERE is_done) AS is_done,
       retry, title, priority, last_page
FROM category
"""


def category_progress_labels(category: DataFrame, progress: DataFrame) -> DataFrame:
    """The monitor's label per category: 'D из T (P%)', or no label without pages."""
    joined = category.select(F.col("id").alias("category_id"), "title") \
        .join(progress, "category_id", "left")
    return joined.select(
        "category_id", "title", F.coalesce("done", F.lit(0)).alias("done"),
        F.coalesce("total", F.lit(0)).alias("total"),
        F.when(F.coalesce(F.col("total"), F.lit(0)) > 0, progress_label("done", "total"))
        .alias("label"))


CATEGORY_PROGRESS_LABELS_SQL = f"""
WITH progress AS ({CATEGORY_PROGRESS_SQL})
SELECT c.id AS category_id, c.title, coalesce(p.done, 0) AS done, coalesce(p.total, 0) AS total,
       CASE WHEN coalesce(p.total, 0) > 0
            THEN CAST(p.done AS VARCHAR) || ' из ' || CAST(p.total AS VARCHAR) || ' ('
                 || CAST(p.pct AS VARCHAR) || '%)' END AS label
FROM category c LEFT JOIN progress p ON p.category_id = c.id
"""
