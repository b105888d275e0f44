"""Notice when the shop changes its page layout: how often each product field is still found."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators import extract

FIELDS = ("ready", "name", "manufacturer", "colors", "price_cleaned", "front_picture", "back_picture",
          "description_text", "sizes")

#: Days before a day that it is compared with.
WEEK = 7


def extraction_drift(snapshot: DataFrame, page: DataFrame,
                     profile: extract.ShopProfile = extract.DEFAULT_PROFILE) -> DataFrame:
    """(day, field, pages, found, share, week_share) per UTC day with fetched product pages, and field.

    ``share`` is how many of the day's pages have the field, ``week_share`` how many
    of the seven calendar days before had it, null if they have no pages.  A
    sudden drop against the week means that a selector no longer fits.

    A page fetched several times at one moment counts once, by its greatest text.
    """
    urls = page.select("url").distinct()
    docs = snapshot.filter(F.col("html").isNotNull()).join(urls, "url", "left_semi").groupBy("url", "fetched_at") \
        .agg(F.max(F.struct("html", "html_after_click")).alias("doc"))
    # Every page is known by its day from here on.
    day = F.date_format("fetched_at", "yyyy-MM-dd")
    records = extract.extract_product(docs.select(day.alias("url"), "doc.*"), profile)
    has = {field: F.col(field) != "" for field in FIELDS} | {
        "ready": F.col("ready"), "sizes": F.col("ready") & (F.size("size_labels") > 0)}
    counts = records.groupBy(F.col("url").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"), *[F.count_if(has[field]).alias(field) for field in FIELDS])
    rows = counts.unpivot(["day", "pages"], list(FIELDS), "field", "found")
    before = Window.partitionBy("field").orderBy(F.unix_date("day")).rangeBetween(-WEEK, -1)
    return rows.select("day", "field", "pages", "found", (F.col("found") / F.col("pages")).alias("share"),
                       (F.sum("found").over(before) / F.sum("pages").over(before)).alias("week_share"))
