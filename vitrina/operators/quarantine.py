"""Quarantine of stored fetches the crawl cannot use.

Each stored row gets the first reason that applies:

1. ``null_html``  the fetch failed;
2. ``duplicate``  an exact copy of another row (of k copies, k-1 are flagged);
3. ``truncated``  the document does not end in ``</html>``;
4. ``no_product`` a product page without the product wrapper ("not found");
5. ``bad_price``  a product page whose price cannot be repriced.

Copies are grouped on all four columns, so exact repeats are parsed once;
only product-page documents that passed the cheap checks are parsed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import html as H
from vitrina.functions.prices import clean_price, convert_price
from vitrina.operators import extract
from vitrina.schemas import TEXT_LIMIT

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REASONS = ("null_html", "duplicate", "truncated", "no_product", "bad_price")


def is_truncated(html: F.Column) -> F.Column:
    """True when the document, without trailing white space, does not end in </html>."""
    return ~F.coalesce(html.rlike(r"(?iU)</html>\s*$"), F.lit(False))


def classify_snapshots(snapshot: DataFrame, page_urls: DataFrame,
                       course: float = 1.0, margin: float = 0.0,
                       profile: extract.ShopProfile = extract.DEFAULT_PROFILE) -> DataFrame:
    """(url, fetched_at, html, html_after_click, copies, reason) per distinct stored row.

    ``reason`` is NULL for usable rows; ``copies`` counts the identical rows.
    Only product-page documents that passed the cheap checks are parsed, in
    the same pass that carries the other rows through.
    """
    copies = snapshot.groupBy("url", "html", "html_after_click", "fetched_at") \
        .agg(F.count(F.lit(1)).alias("copies"))
    marked = copies.join(page_urls.select("url").distinct().withColumn("_product", F.lit(True)),
                         "url", "left")
    cheap = (F.when(F.col("html").isNull(), F.lit("null_html"))
              .when(is_truncated(F.col("html")), F.lit("truncated")))
    staged = marked.select("url", "html", "html_after_click", "fetched_at", "copies",
                           cheap.alias("_cheap"),
                           (F.coalesce(F.col("_product"), F.lit(False)) & cheap.isNull())
                           .alias("_parse"))
    parsed = extract.parse_pages(staged, _parse_flagged(profile), CLASSIFIED_FIELDS)
    _, price_error = convert_price(F.substring(clean_price("price_text"), 1, TEXT_LIMIT),
                                   course, margin)
    reason = (F.when(F.col("_cheap").isNotNull(), F.col("_cheap"))
                .when(~F.col("_parse"), F.lit(None))
                .when(~F.col("ready"), F.lit("no_product"))
                .when(price_error, F.lit("bad_price")))
    return parsed.select("url", "fetched_at", "html", "html_after_click", "copies",
                         reason.alias("reason"))


CLASSIFIED_FIELDS = ("url string, html string, html_after_click string, fetched_at timestamp, "
                     "copies long, _cheap string, _parse boolean, ready boolean, price_text string")


def _parse_flagged(profile: extract.ShopProfile):
    def run(batches):
        ready_sel = H.Selector(profile.ready)
        price_sel = H.Selector(profile.price)
        for batch in batches:
            ready, price = [], []
            for html, todo in zip(batch["html"], batch["_parse"]):
                if not todo:
                    ready.append(None)
                    price.append(None)
                    continue
                try:
                    root = H.parse(html)
                    ok = H.has_element(root, ready_sel)
                    found = price_sel.select(root, first=True) if ok else []
                    ready.append(ok)
                    price.append(H.element_text(found[0]) if found else "")
                except Exception:  # an unparsable document has no product
                    ready.append(False)
                    price.append("")
            out = batch.copy()
            out["ready"] = ready
            out["price_text"] = price
            yield out
    return run


def snapshot_quarantine(classified: DataFrame) -> DataFrame:
    """(url, fetched_at, reason, rows): flagged stored rows per time and reason."""
    # All findings of a row at once, so that no document is parsed for each of them.
    own = F.struct("reason", F.when(F.col("reason") == "null_html", F.col("copies")).otherwise(F.lit(1).cast("bigint"))
                   .alias("rows"))
    repeated = F.struct(F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("rows"))
    flagged = classified.select("url", "fetched_at", F.explode(F.array_compact(F.array(
        F.when(F.col("reason").isNotNull(), own),
        F.when(F.col("html").isNotNull() & (F.col("copies") > 1), repeated)))).alias("found")) \
        .select("url", "fetched_at", "found.reason", "found.rows")
    return flagged.groupBy("url", "fetched_at", "reason").agg(
        F.sum("rows").cast("bigint").alias("rows"))


def usable_snapshots(classified: DataFrame) -> DataFrame:
    """One row per distinct usable stored fetch."""
    return classified.filter(F.col("reason").isNull()).select(
        "url", "html", "html_after_click", "fetched_at")
