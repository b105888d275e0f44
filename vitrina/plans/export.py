"""Feed exports: CSV files per category and the queue of export form requests.

CSV files follow the shop importer's format: comma separated, every field
quoted, quotes doubled, ``\\n`` line ends, the three preamble rows written as
data.  Rows are hash-partitioned by category and sorted inside each
partition, so each category's feed is written by one task into one file in
feed order (or, opt-in, range-partitioned into ordered part files so a very
large category is written by many tasks), and no feed is ever collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.analytics import (FEED_REQUEST_PARAMS_SQL, export_price_sql,
                                        feed_request_params, price_error_sql)
from vitrina.operators.feed import (FEED_COLUMNS, HEADER_LABELS, category_products, facts_of,
                                    preamble_rows, product_feed_rows, request_feed_sql)
from vitrina.operators.ids import assign_ids
from vitrina.operators.whole_shop import order_keys

CSV_OPTIONS = {
    "quoteAll": "true", "quote": '"', "escape": '"', "sep": ",", "lineSep": "\n",
    "header": "false", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_feed_csv(feed: DataFrame, path: str, parts: int | None = None) -> None:
    """Write each category's feed under ``path/category_id=<id>/``.

    By default a category is one CSV file, written by one task.  With
    ``parts``, rows are range-partitioned on the feed order into that many
    tasks, so a very large category is written in parallel as several part
    files whose names sort in feed order (concatenated they are the feed).
    """
    keys = ["category_id", F.col("product_id").asc_nulls_first(), "row_seq"]
    if parts:
        ordered = feed.repartitionByRange(int(parts), *keys).sortWithinPartitions(*keys)
    else:
        # A hash of the id, not the id itself: Spark may take the union below for
        # already dealt by category_id and leave each of its inputs in place.
        ordered = feed.repartition(F.xxhash64("category_id", F.lit("file"))).sortWithinPartitions(*keys)
    ordered.select("category_id", *FEED_COLUMNS).write.mode("errorifexists") \
        .partitionBy("category_id").options(**CSV_OPTIONS).csv(path)


def write_import_csv(rows: DataFrame, path: str) -> None:
    """Write the import of a whole shop in order, its column labels first.

    Tasks write ranges of the order as part files, which joined in name order
    are the import; no task gets more than its share of a large category.
    """
    labels = rows.sparkSession.createDataFrame(
        [(None, None, None, *HEADER_LABELS)], ", ".join(
            ["path string", "product_id bigint", "row_seq int", *[f"`{c}` string" for c in FEED_COLUMNS]]))
    keys = order_keys()
    labels.unionByName(rows.select(*labels.columns)).withColumns(keys).repartitionByRange(*keys) \
        .sortWithinPartitions(*keys).select(*FEED_COLUMNS).write.options(**CSV_OPTIONS).csv(path)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The written feed files, with ``category_id`` and the file of each row."""
    schema = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", category_id bigint"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path) \
        .withColumn("file", F.input_file_name())


def feed_files(spark: SparkSession, path: str, feed: DataFrame) -> DataFrame:
    """(category_id, file, rows) of the files that ``feed`` was written to, one per category.

    The file names come from the folder's listing and the rows from the feed:
    a cell may hold line breaks, so lines of a file are not its rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.csv").load(path).select(
            F.regexp_extract("path", r"category_id=(-?\d+)/", 1).cast("bigint").alias("category_id"),
            F.col("path").alias("file"))
    return files.join(feed.groupBy("category_id").agg(F.count(F.lit(1)).alias("rows")), "category_id")


def numbered_requests(feed_request: DataFrame, category: DataFrame) -> DataFrame:
    """Parsed form requests with a request number in submission order."""
    return assign_ids(feed_request_params(feed_request, category),
                      ["requested_at", "category_id", "gender", "course", "margin"], 0, "request_no")


def request_exports(feed_request: DataFrame, category: DataFrame, page: DataFrame,
                    product: DataFrame, size: DataFrame) -> DataFrame:
    """Feed rows of every servable export request, keyed by ``request_no``.

    Each request uses its own rate, margin and gender.  A request for an
    unknown category gets the preamble only; one whose rate or margin cannot
    be read gets no rows (``feed_request_params`` flags it).
    """
    requests = numbered_requests(feed_request, category).filter(~F.col("param_error"))
    carry = ("request_no", "_gender", "_course", "_margin")
    req = requests.select("request_no", "category_id", F.col("gender").alias("_gender"),
                          F.col("course").alias("_course"), F.col("margin").alias("_margin"))
    prods = category_products(product, page).join(req, "category_id")
    facts = facts_of(prods, size, F.col("_course"), F.col("_margin"), carry)
    body = product_feed_rows(facts, F.col("_gender"), ("request_no",))
    head = preamble_rows(req.withColumnRenamed("category_id", "id"), ("request_no",))
    return head.unionByName(body)


# Servable requests numbered in submission order (NULLs first, as Spark sorts).
NUMBERED_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY requested_at, category_id, gender NULLS FIRST,
                                     course NULLS FIRST, margin NULLS FIRST) AS request_no,
         category_id, gender, course, margin, param_error
  FROM ({FEED_REQUEST_PARAMS_SQL}))
WHERE NOT param_error
"""

REQUEST_EXPORTS_SQL = request_feed_sql(
    NUMBERED_REQUESTS_SQL, export_price_sql("r.course", "r.margin", "p.price_cleaned"),
    price_error_sql("r.course", "r.margin", "p.price_cleaned"))
