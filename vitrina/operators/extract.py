"""Extraction jobs: stored HTML to raw fields, one parse per document.

Each job is a ``mapInPandas`` over Arrow batches of (url, html, ...): the
document is parsed once, every selector of the shop profile is evaluated on
the same tree, and raw strings and arrays come back to the JVM.  Everything
after that (price cleaning, length cuts, pager arithmetic, link building) is
built-in Column expressions.  A document that cannot be parsed yields its row
with an ``error`` text instead of failing the task.

Callers select only the key and HTML columns and filter the documents before
extracting, because filters cannot be pushed through a Python stage.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import html as H
from vitrina.functions.prices import clean_price
from vitrina.functions.text import (absolute_link, breadcrumb_title, crumb_count,
                                    last_page, pagination_prefix, url_slug)
from vitrina.schemas import DESCRIPTION_LIMIT, TEXT_LIMIT
from vitrina.session import bound_batches

# Ship the parsing code with the tasks, so workers need no installed package.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ShopProfile:
    """CSS selectors and base URLs of one shop's page layout."""
    category_base: str = "https://www.ride-gear.example/shop/ru_RU/"
    link_base: str = "https://www.ride-gear.example/shop/ru_RU"
    pager: str = 'li > a[rel="next"]'
    breadcrumbs: str = 'span[itemprop="itemListElement"] span[itemprop="name"]'
    product_links: str = ".CategoryProducts .InfoArea .ImageArea > a"
    ready: str = ".ContentAreaWrapper"
    name: str = '.ICProductVariationArea [itemprop="name"]'
    manufacturer: str = '.ICProductVariationArea [itemprop="manufacturer"]'
    colors: str = ".ICVariationSelect .Headline.image .Bold.Value"
    sizes: str = ".ICVariationSelect li > button"
    disabled_sizes: str = ".ICVariationSelect li.disabled > button"
    price: str = ".PriceArea .Price"
    main_image: str = "#ICImageMediumLarge"
    description: str = '.description[itemprop="description"]'


DEFAULT_PROFILE = ShopProfile()

PRODUCT_FIELDS = (
    "url string, ready boolean, name string, manufacturer string, colors string, "
    "price_text string, front_picture string, back_picture string, "
    "description_text string, description_html string, size_labels array<string>, "
    "disabled_labels array<string>, error string")

CATEGORY_FIELDS = ("url string, pager_labels array<string>, pager_hrefs array<string>, "
                   "crumbs array<string>, error string")

LINK_FIELDS = "url string, hrefs array<string>, error string"

ELEMENT_FIELDS = ("url string, field string, pos int, tag string, text string, "
                  "leading_text string, attributes map<string,string>, error string")


def _product_record(url: str, html: str | None, after: str | None,
                    sel: dict[str, "H.Selector"]) -> dict:
    record = {"url": url, "ready": False, "name": "", "manufacturer": "", "colors": "",
              "price_text": "", "front_picture": "", "back_picture": "",
              "description_text": "", "description_html": "", "size_labels": [],
              "disabled_labels": [], "error": None}
    if html is None or not H.may_match(html, sel["ready"]):
        return record
    try:
        root = H.parse(html)
        if not H.has_element(root, sel["ready"]):
            return record
        record["ready"] = True

        def first_text(key: str) -> str:
            found = sel[key].select(root, first=True)
            return H.element_text(found[0]) if found else ""

        record["name"] = first_text("name")
        record["manufacturer"] = first_text("manufacturer")
        record["colors"] = first_text("colors")
        record["price_text"] = first_text("price")
        image = sel["main_image"].select(root, first=True)
        record["front_picture"] = image[0].attrs.get("src", "") if image else ""
        description = sel["description"].select(root, first=True)
        if description:
            record["description_text"] = H.element_text(description[0])
            record["description_html"] = H.inner_html(description[0], html)
        record["size_labels"] = [H.element_text(e) for e in sel["sizes"].select(root)]
        record["disabled_labels"] = [H.element_text(e) for e in sel["disabled_sizes"].select(root)]
        if after is not None:
            record["back_picture"] = H.first_attribute(after, sel["main_image"], "src") or ""
    except Exception as exc:  # one bad document must not fail the task
        record["error"] = f"{type(exc).__name__}: {exc}"
    return record


def _product_batches(profile: ShopProfile):
    keys = ("ready", "name", "manufacturer", "colors", "sizes", "disabled_sizes", "price",
            "main_image", "description")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sel = {k: H.Selector(getattr(profile, k)) for k in keys}
        for batch in batches:
            after = batch["html_after_click"] if "html_after_click" in batch else [None] * len(batch)
            rows = [_product_record(u, h, a, sel)
                    for u, h, a in zip(batch["url"], batch["html"], after)]
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in PRODUCT_FIELDS.split(", ")])
    return run


def _category_batches(profile: ShopProfile):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pager = H.Selector(profile.pager)
        crumbs = H.Selector(profile.breadcrumbs)
        for batch in batches:
            rows = []
            for url, html in zip(batch["url"], batch["html"]):
                row = {"url": url, "pager_labels": None, "pager_hrefs": None,
                       "crumbs": None, "error": None}
                if html is not None:
                    try:
                        root = H.parse(html)
                        anchors = pager.select(root)
                        row["pager_labels"] = [H.leading_text(a) for a in anchors]
                        row["pager_hrefs"] = [a.attrs.get("href") for a in anchors]
                        row["crumbs"] = [H.leading_text(c) for c in crumbs.select(root)]
                    except Exception as exc:  # keep the row, report the failure
                        row["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(row)
            yield pd.DataFrame(rows, columns=["url", "pager_labels", "pager_hrefs", "crumbs", "error"])
    return run


def _link_batches(profile: ShopProfile):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = H.Selector(profile.product_links)
        for batch in batches:
            rows = []
            for url, html in zip(batch["url"], batch["html"]):
                row = {"url": url, "hrefs": [], "error": None}
                if html is not None:
                    try:
                        row["hrefs"] = [a.attrs.get("href", "") for a in anchors.select(H.parse(html))]
                    except Exception as exc:  # keep the row, report the failure
                        row["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(row)
            yield pd.DataFrame(rows, columns=["url", "hrefs", "error"])
    return run


def _element_batches(selectors: dict[str, tuple[str, bool]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = {name: (H.Selector(css), first) for name, (css, first) in selectors.items()}
        columns = ["url", "field", "pos", "tag", "text", "leading_text", "attributes", "error"]
        for batch in batches:
            rows = []
            for url, html in zip(batch["url"], batch["html"]):
                if html is None:
                    continue
                try:
                    root = H.parse(html)
                    rows += [(url, name, pos, el.tag, H.element_text(el), H.leading_text(el),
                              dict(el.attrs), None)
                             for name, (selector, first) in compiled.items()
                             for pos, el in enumerate(selector.select(root, first=first))]
                except Exception as exc:  # report the document instead of failing
                    rows.append((url, None, None, None, None, None, None,
                                 f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=columns)
    return run


# -- table jobs ---------------------------------------------------------------

#: Documents of which a task holds the trees and fields at a time.
SLICE = 100


def in_slices(run):
    """``run`` over short slices of the batches, so that a worker's memory doesn't follow their length."""
    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return run(batch[at:at + SLICE] for batch in batches for at in range(0, len(batch), SLICE))
    return sliced


def parse_pages(docs: DataFrame, run, fields: str) -> DataFrame:
    """What ``run`` makes of documents; a worker holds a few MB of them at a time, however many there are."""
    bound_batches(docs.sparkSession)
    return docs.mapInPandas(in_slices(run), fields)


def _docs(docs: DataFrame, with_click: bool) -> DataFrame:
    cols = ["url", "html"] + (["html_after_click"] if with_click else [])
    return docs.select(*cols)


def parse_products(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw product fields per document (url, html, html_after_click)."""
    return parse_pages(_docs(docs, True), _product_batches(profile), PRODUCT_FIELDS)


def product_records(parsed: DataFrame) -> DataFrame:
    """Stored product form of parsed product pages.

    Prices lose ASCII spaces and take '.' for ','; descriptions are cut to
    5,000 characters and other fields to 2,044 (code points).  Pages without
    the product wrapper are not ready and carry only empty texts.
    """
    ready = F.col("ready")

    def cut(c: str, n: int) -> F.Column:
        return F.when(ready, F.substring(F.col(c), 1, n)).otherwise(F.lit(""))

    return parsed.select(
        "url", "ready",
        F.when(ready, F.substring(url_slug("url"), 1, TEXT_LIMIT)).otherwise(F.lit("")).alias("name_url"),
        cut("name", TEXT_LIMIT).alias("name"),
        cut("manufacturer", TEXT_LIMIT).alias("manufacturer"),
        cut("colors", TEXT_LIMIT).alias("colors"),
        F.when(ready, F.substring(clean_price("price_text"), 1, TEXT_LIMIT)).otherwise(F.lit(""))
        .alias("price_cleaned"),
        cut("front_picture", TEXT_LIMIT).alias("front_picture"),
        cut("back_picture", TEXT_LIMIT).alias("back_picture"),
        cut("description_text", DESCRIPTION_LIMIT).alias("description_text"),
        cut("description_html", DESCRIPTION_LIMIT).alias("description_html"),
        "size_labels", "disabled_labels", "error")


def extract_product(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    return product_records(parse_products(docs, profile))


PRODUCT_RECORD_COLUMNS = ("url", "ready", "name_url", "name", "manufacturer", "colors",
                          "price_cleaned", "front_picture", "back_picture",
                          "description_text", "description_html")


def size_labels(records: DataFrame) -> DataFrame:
    """(url, value, available) for ready pages: one row per distinct label.

    A label shown at least once on a disabled button cannot be ordered.
    """
    ready = records.filter(F.col("ready"))
    labels = ready.select("url", F.explode(F.array_distinct("size_labels")).alias("value"),
                          "disabled_labels")
    return labels.select("url", "value",
                         (~F.coalesce(F.array_contains("disabled_labels", F.col("value")),
                                      F.lit(False))).alias("available"))


def parse_category_pages(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    return parse_pages(_docs(docs, False), _category_batches(profile), CATEGORY_FIELDS)


def category_meta(parsed: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, last_page, page_url, title, failed, valid) from parsed category pages.

    A page fails when its pager has a single label, the second-to-last label
    is not an integer, or the first pager link does not end in 'Page=' and
    digits; it is valid when it did not fail, has pages, a pagination URL and
    at least one breadcrumb after 'home'.
    """
    labels = F.coalesce(F.col("pager_labels"), F.array().cast("array<string>"))
    hrefs = F.coalesce(F.col("pager_hrefs"), F.array().cast("array<string>"))
    crumbs = F.coalesce(F.col("crumbs"), F.array().cast("array<string>"))
    lp = last_page(labels)
    prefix = pagination_prefix(hrefs, F.col("url"), profile.category_base)
    failed = lp.isNull() | prefix.isNull() | F.col("error").isNotNull()
    out = parsed.select(
        "url", F.when(~failed, lp).alias("last_page"), F.when(~failed, prefix).alias("page_url"),
        F.when(~failed, breadcrumb_title(crumbs)).alias("title"), failed.alias("failed"),
        (crumb_count(crumbs) > 0).alias("_crumbs"))
    valid = (~F.col("failed") & (F.col("last_page") != 0) & (F.col("page_url") != "")
             & F.col("_crumbs"))
    return out.select("url", "last_page", "page_url", "title", "failed",
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def valid_category_meta(meta: DataFrame) -> DataFrame:
    """Category pages that may update their category: parsed, with pages, a
    pagination URL and at least one breadcrumb."""
    return meta.filter(F.col("valid"))


def extract_category_meta(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, last_page, page_url, title, failed, valid) of category pages (url, html)."""
    return category_meta(parse_category_pages(docs, profile), profile)


def parse_listing_links(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    return parse_pages(_docs(docs, False), _link_batches(profile), LINK_FIELDS)


def listing_links(parsed: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, link): distinct absolute product links per listing document."""
    links = parsed.select("url", F.explode(F.array_distinct("hrefs")).alias("href"))
    return links.select("url", absolute_link(profile.link_base, F.col("href")).alias("link")) \
        .distinct()


def extract_product_links(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, link): distinct absolute product links of listing pages (url, html)."""
    return listing_links(parse_listing_links(docs, profile), profile)


def shows_product(html: str, profile: ShopProfile = DEFAULT_PROFILE) -> F.Column:
    """Whether the document in column ``html`` shows a product; null if it can't be read."""
    def shown(html: str, sel: "H.Selector") -> bool | None:
        try:
            return H.has_element(H.parse(html), sel)
        except Exception:  # one bad document must not fail the task
            return None

    @F.pandas_udf("boolean")
    def ready(documents: pd.Series) -> pd.Series:
        sel = H.Selector(profile.ready)
        return pd.Series([None if html is None else shown(html, sel) for html in documents], dtype="object")

    return ready(html)


def ready_products(records: DataFrame) -> DataFrame:
    """Records of pages that show a product (the product wrapper is present).

    A record that could not be read to its end has an ``error`` and is no
    product: its page stays pending.
    """
    return records.filter(F.col("ready") & F.col("error").isNull())


def extract_pictures(docs: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, front_picture, back_picture) of ready product pages.

    The back picture is the main image after the second thumbnail was
    clicked (``html_after_click``), '' when that fetch is missing.
    """
    return ready_products(extract_product(docs, profile)).select(
        "url", "front_picture", "back_picture")


def select_elements(docs: DataFrame, selectors: dict[str, tuple[str, bool]]) -> DataFrame:
    """Generic extraction: matches of named CSS selectors across documents.

    ``selectors`` maps a field name to (css, first_only).  Returns one row per
    match: (url, field, pos, tag, text, leading_text, attributes, error).
    """
    for css, _ in selectors.values():
        H.Selector(css)  # fail fast on an unsupported selector, before any task runs
    return parse_pages(_docs(docs, False), _element_batches(selectors), ELEMENT_FIELDS)


def profile_selectors(profile: ShopProfile = DEFAULT_PROFILE) -> dict[str, tuple[str, bool]]:
    """Every field of a shop profile as a generic selector set."""
    many = {"pager", "breadcrumbs", "product_links", "sizes", "disabled_sizes"}
    return {name: (css, name not in many) for name, css in vars(profile).items()
            if not name.endswith("_base")}
