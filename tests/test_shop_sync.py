"""Withdrawals and the import of the whole shop: what leaves the catalog, and what the target shop is given."""

from __future__ import annotations

import csv
import glob
import re

import pandas as pd
import pytest

from vitrina import jobs, schemas
from vitrina.operators import analytics, feed, whole_shop, withdrawal
from vitrina.plans import export
from vitrina.sources.catalog import Catalog

from conftest import assert_same, data_dir, duck, rows_of, spark_rows

SHOWN = '<html><div class="ContentAreaWrapper">x</div></html>'
GONE = "<html><p>not found</p></HTML> \n\n"


def _day(k: int):
    return pd.Timestamp(f"2026-06-{k:02}", tz="UTC").to_pydatetime()


def _product(key: int, page: int, url: str, name: str = "", updated=None):
    return (key, page, url, url, "", "red", "", "", "", "", name, "10€", True, 0, _day(1), updated)


def _withdrawn_by_hand(root: str) -> list[tuple]:
    page, product, size, snapshot = (pd.read_parquet(f"{root}/{name}.parquet") for name in ("page", "product", "size", "snapshot"))
    fetches: dict = {}
    for row in snapshot[snapshot.html.notna()].itertuples():
        ready = bool(re.search(r'class="([^"]* )?ContentAreaWrapper[ "]', row.html))
        if ready or row.html.rstrip().lower().endswith("</html>"):
            fetches.setdefault(row.url, []).append((row.fetched_at, ready))
    category = dict(zip(page.id, page.category_id))
    out = []
    for row in product.itertuples():
        written = row.created_at if pd.isna(row.updated_at) else row.updated_at
        newer = [fetch for fetch in fetches.get(row.url, []) if fetch[0] > written]
        shown = max((at for at, ready in newer if ready), default=written)
        gone = [at for at, ready in newer if not ready and at > shown]
        if gone:
            labels = sorted(set(size[(size.product_id == row.id) & size.available].value))
            out.append((row.id, category.get(row.page_id), row.url, min(gone), labels))
    return rows_of(pd.DataFrame(out, columns=["id", "category_id", "url", "gone_since", "orderable"]).astype(
        {"category_id": object}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal_matches_a_plain_reading(spark, folder):
    root = data_dir(folder)
    want = _withdrawn_by_hand(root)
    assert spark_rows(jobs.catalog_withdrawal(spark, root)) == want
    assert want or folder == "odd"


def test_withdrawal_needs_a_complete_page_without_the_product(spark):
    # Made-up fetches since the products were written: gone twice, broken off, back again, both at once, too old, failed.
    fetches = [("a", GONE, 5), ("a", GONE, 4), ("a", GONE, 4), ("a", SHOWN, 3), ("a", GONE, 2), ("b", "<html><p>not fo", 4),
               ("c", GONE, 3), ("c", SHOWN[:-9], 4), ("d", GONE, 4), ("d", SHOWN, 4), ("e", GONE, 3), ("f", None, 4), ("g", GONE, 4)]
    snapshot = spark.createDataFrame([(url, html, None, _day(k)) for url, html, k in fetches], schemas.SNAPSHOT)
    product = spark.createDataFrame(
        [_product(k, 10 + k, url, updated=_day(3) if url == "e" else None) for k, url in enumerate("abcdefg", 1)], schemas.PRODUCT)
    page = spark.createDataFrame([(10 + k, "u", _day(1), None, True, 5, 0) for k in range(1, 7)], schemas.PAGE)
    size = spark.createDataFrame([(1, 1, True, "M"), (2, 1, False, "L"), (3, 1, True, ""), (4, 2, True, "M"), (5, 99, True, "S")],
                                 schemas.SIZE)
    gone = withdrawal.withdrawn_products(page, product, size, snapshot).checkpoint()
    assert spark_rows(gone.drop("page_id")) == rows_of(pd.DataFrame(
        [(1, 5, "a", _day(4), ["", "M"]), (7, None, "g", _day(4), [])], columns=list("abcde")).astype({"b": object}))

    sale = withdrawal.last_feed(page, product, size, gone, "", 90.0, 500.0).filter("product_id is not null").collect()
    assert [{row[c] for row in sale if row.currency} for c in ("orderable", "in_stock", "stock_europe")] == [{"0"}] * 3
    assert {row.product_id for row in sale} == {1} and len(sale) == 5

    new = withdrawal.without_withdrawn(page, product, size, gone)
    assert {row.id for row in new["product"].collect()} == {2, 3, 4, 5, 6} and {row.id for row in new["size"].collect()} == {4, 5}
    assert {row.id: row.is_done for row in new["page"].collect()} == {10 + k: k != 1 for k in range(1, 7)}
    assert new["page"].drop("is_done").exceptAll(page.drop("is_done")).isEmpty()
    assert withdrawal.withdrawn_products(new["page"], new["product"], new["size"], snapshot).isEmpty()


PRICE = analytics.export_price_sql(jobs.FEED_COURSE, jobs.FEED_MARGIN, "p.price_cleaned")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_shop_import_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.whole_shop_import(spark, root), duck(root), whole_shop.whole_shop_import_sql(PRICE))


def _shop(spark):
    """Made-up categories with crumbs that sort unlike their titles, and products that several of them list."""
    categories = [(1, "", 9), (2, "B,C", 0), (3, "B C", 0), (4, "B", 1), (5, "b!,c", 0)]
    category = spark.createDataFrame([(k, f"c{k}", _day(1), None, False, 0, title, rank, 1) for k, title, rank in categories],
                                     schemas.CATEGORY)
    listed = [(11, "x", 1), (12, "x", 2), (13, "x", 4), (14, "y", 1), (15, "z", 2), (16, "z", 3), (17, "v", 77)]
    page = spark.createDataFrame([(k, url, _day(1), None, True, c, 0) for k, url, c in listed], schemas.PAGE)
    product = spark.createDataFrame([_product(100 - k, k, url, f'{url} "{k}"') for k, url, _ in listed], schemas.PRODUCT)
    size = spark.createDataFrame([(3, 87, True, "M"), (2, 87, False, "M"), (1, 87, True, "S"), (4, 85, True, "L")], schemas.SIZE)
    return category, page, product, size


def test_every_product_stands_once_under_its_category(spark, tmp_path):
    rows = whole_shop.import_rows(*_shop(spark), "", 90.0, 500.0).checkpoint()
    got = [tuple(row) for row in whole_shop.numbered_rows(rows).orderBy("position").select(
        "path", "product_id", "row_seq", "name", "stock", "size").collect()]
    assert got == [
        (None, 86, 0, "y '14'", 1, ""), (None, 86, 1, "y '14'", 0, ""),
        ("B", None, None, "B", None, ""),
        ("B", 87, 0, "x '13'", 2, "<{M,M,S}>"), ("B", 87, 1, "x '13'", 0, "M"), ("B", 87, 2, "x '13'", 1, "M"),
        ("B", 87, 3, "x '13'", 1, "S"),
        ("B,C", None, None, "C", None, ""), ("B,C", 85, 0, "z '15'", 1, "<{L}>"), ("B,C", 85, 1, "z '15'", 1, "L"),
        ("B C", None, None, "B C", None, ""), ("b!", None, None, "b!", None, ""), ("b!,c", None, None, "c", None, "")]

    export.write_import_csv(rows, f"{tmp_path}/import")
    lines = [line for part in sorted(glob.glob(f"{tmp_path}/import/*.csv"))
             for line in csv.reader(open(part, encoding="utf-8", newline=""))]
    assert lines[0] == list(feed.HEADER_LABELS) and {len(line) for line in lines} == {39}
    products = [at for at, (_, key, seq, *_) in enumerate(got, 1) if key and seq == 0]
    names = [name for _, _, _, name, *_ in got]
    assert [line[0] for line in lines[1:] if any(line)] == names and len(lines) == 1 + len(got) + len(products)
    blank = [at for at, line in enumerate(lines) if not any(line)]
    assert blank == [3, 9, 13]
    links = [line[22] for line in lines[1:] if any(line) and not line[3]]
    assert links[:3] == ["b", "b/c", "b-c"] and len(set(links)) == 5 and all(links)


def test_import_of_an_empty_catalog(spark, tmp_path):
    none = [spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.CATALOG_TABLES]
    rows = whole_shop.import_rows(*none, "", 90.0, 500.0)
    assert whole_shop.numbered_rows(rows).isEmpty()
    export.write_import_csv(rows, f"{tmp_path}/import")
    assert spark.read.text(f"{tmp_path}/import").count() == 1
    snapshot = spark.createDataFrame([], schemas.SNAPSHOT)
    assert withdrawal.withdrawn_products(*none[1:], snapshot).isEmpty()


def test_pages_of_withdrawn_products_are_fetched_again(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    gone = withdrawal.withdrawn_products(c.page, c.product, c.size, c.snapshot).checkpoint()
    new = withdrawal.without_withdrawn(c.page, c.product, c.size, gone)
    assert new["page"].count() == c.page.count() and new["product"].count() == c.product.count() - gone.count()
    opened = new["page"].join(gone.selectExpr("page_id AS id"), "id", "left_semi")
    assert not opened.isEmpty() and opened.filter("is_done").isEmpty()
