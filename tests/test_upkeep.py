"""Cleanup, compaction and drift: their rules against plain readings, and what they must not change."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from vitrina import jobs, schemas
from vitrina.functions import html as H
from vitrina.operators import cleanup, compaction, refresh
from vitrina.operators.drift import FIELDS
from vitrina.schemas import CATALOG_TABLES
from vitrina.sources.catalog import Catalog, read_table

from conftest import assert_same, data_dir, duck, rows_of, spark_rows


def _tangled_catalog(spark):
    """Made-up tables with orphans at every level and doubles that only merged parents reveal."""
    rng = random.Random(11)
    day = pd.Timestamp("2026-06-01", tz="UTC").to_pydatetime()
    done = lambda: rng.random() < 0.4
    tables = {
        "category": [(k, f"c{k % 5}", day, None, done(), 0, "", 0, 1) for k in range(1, 13)],
        "page": [(k, f"p{rng.randrange(6)}", day, None, done(), rng.randrange(1, 15), 0) for k in range(1, 121)],
        "product": [(k, rng.randrange(1, 130), f"p{rng.randrange(2)}", *[""] * 9, done(), 0, day, None) for k in range(1, 201)],
        "size": [(k, rng.randrange(1, 215), done(), rng.choice("SML")) for k in range(1, 501)],
    }
    return {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in tables.items()}


def _cleaned_by_hand(tables) -> set[tuple]:
    out, above = set(), None
    for name, parent, value in cleanup.LEVELS:
        groups, rows = {}, {}
        for row in tables[name].collect():
            up = None if parent is None else above.get(row[parent])
            if parent and (up is None or name == "size" and up != row[parent]):
                out.add((name, row["id"], None, None))
                continue
            rows[row["id"]] = up
            order = (name != "size" and not row["is_done"], row["id"])
            groups.setdefault((up, row[value]), []).append(order)
        above = {key: min(group)[1] for group in groups.values() for _, key in group}
        out |= {(name, key, kept, rows[key] if kept == key else None) for key, kept in above.items()}
    return out


def test_cleanup_merges_from_categories_down(spark):
    tables = _tangled_catalog(spark)
    maps = cleanup.survivor_maps(tables)
    report = cleanup.cleanup_report(tables, maps).collect()
    assert {tuple(row) for row in report} == _cleaned_by_hand(tables) and len(report) == 12 + 120 + 200 + 500
    clean = {name: table.checkpoint() for name, table in cleanup.cleaned(tables, maps).items()}
    for name, parent, _ in cleanup.LEVELS:
        other = [c for c in tables[name].columns if c != parent]
        assert clean[name].columns == tables[name].columns
        assert clean[name].select(other).exceptAll(tables[name].select(other)).isEmpty()
    again = cleanup.cleanup_report(clean, cleanup.survivor_maps(clean))
    assert again.filter("kept_id is null or kept_id != id").isEmpty()
    assert again.count() == sum(table.count() for table in clean.values()) < len(report)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleanup_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.catalog_cleanup(spark, root), duck(root), cleanup.CATALOG_CLEANUP_SQL)


def test_cleanup_of_empty_tables(spark):
    none = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in CATALOG_TABLES}
    assert cleanup.cleanup_report(none, cleanup.survivor_maps(none)).isEmpty()


def test_compaction_of_fetches_at_one_moment(spark, tmp_path):
    # Made-up fetches: copies, equal pages with other clicks, a greater text that shows no product, and no product page.
    shown = '<div class="ContentAreaWrapper"><div class="PriceArea"><b class="Price">{}</b></div></div>'
    at, later = pd.Timestamp("2026-06-01", tz="UTC").to_pydatetime(), pd.Timestamp("2026-06-02", tz="UTC").to_pydatetime()
    rows = [("p", shown.format(1), None, at), ("p", shown.format(1), "a", at), ("p", shown.format(1), "b", at),
            ("p", shown.format(1), "b", at), ("p", "<p>not found", None, at), ("p", None, None, later),
            ("x", "1", None, at), ("x", "2", None, at), ("x", "0", None, later), ("x", "0", None, later)]
    spark.createDataFrame(rows, schemas.SNAPSHOT).repartition(3).write.parquet(f"{tmp_path}/snapshot.parquet")
    snapshot, page = read_table(spark, str(tmp_path), "snapshot"), spark.createDataFrame([("p",)], "url string")
    needed = compaction.needed_fetches(snapshot, page)
    kept = compaction.kept_fetches(snapshot, needed).collect()
    assert sorted((r.url, r.html, r.html_after_click) for r in kept) == sorted(
        [("p", shown.format(1), "b"), ("p", "<p>not found", None), ("x", "0", None)])
    assert sorted((r.url, r.latest, r.price, r.availability) for r in needed.collect()) == [
        ("p", False, True, False), ("p", True, False, False), ("x", True, False, False)]


def _texts(html: str, after: str | None) -> dict[str, bool]:
    root = H.parse(html)

    def text(css: str) -> str:
        found = H.Selector(css).select(root, first=True)
        return H.element_text(found[0]) if found else ""

    def picture(page: str | None) -> str:
        found = H.Selector("#ICImageMediumLarge").select(H.parse(page or ""), first=True)
        return found[0].attrs.get("src", "") if found else ""

    if not H.Selector(".ContentAreaWrapper").select(root):
        return dict.fromkeys(FIELDS, False)
    return {"ready": True, "name": text('.ICProductVariationArea [itemprop="name"]') != "",
            "manufacturer": text('.ICProductVariationArea [itemprop="manufacturer"]') != "",
            "colors": text(".ICVariationSelect .Headline.image .Bold.Value") != "",
            "price_cleaned": text(".PriceArea .Price") != "", "front_picture": picture(html) != "",
            "back_picture": picture(after) != "", "description_text": text('.description[itemprop="description"]') != "",
            "sizes": bool(H.Selector(".ICVariationSelect li > button").select(root))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_a_plain_count(spark, folder):
    root = data_dir(folder)
    urls = set(pd.read_parquet(f"{root}/page.parquet").url)
    seen = pd.read_parquet(f"{root}/snapshot.parquet")
    seen = seen[seen.html.notna() & seen.url.isin(urls)]
    seen = seen.assign(order=seen.html_after_click.fillna("")).sort_values(["html", "order"]).groupby(["url", "fetched_at"]).tail(1)
    days: dict = {}
    for row in seen.itertuples():
        days.setdefault(row.fetched_at.date(), []).append(_texts(row.html, row.html_after_click))
    want = []
    for day, own in days.items():
        week = [page for d, pages in days.items() if 1 <= (day - d).days <= 7 for page in pages]
        for field in FIELDS:
            found = sum(page[field] for page in own)
            want.append((day, field, len(own), found, found / len(own), sum(p[field] for p in week) / len(week) if week else None))
    got = jobs.extraction_drift(spark, root)
    assert spark_rows(got) == rows_of(pd.DataFrame(want, columns=got.columns))


SHOWN = """<div class="ContentAreaWrapper"><div class="ICProductVariationArea"><h1 itemprop="name">{}</h1></div>
<div class="PriceArea"><b class="Price">{}</b></div><div class="ICVariationSelect"><ul>{}</ul></div></div>"""


def test_refresh_tells_what_an_import_has_to_change(spark):
    # Made-up products: a new price and sizes, an older fetch, an unready newer one, an unfinished one and no change.
    then, old, new = (pd.Timestamp(f"2026-06-0{k}", tz="UTC").to_pydatetime() for k in (2, 1, 3))
    sizes = "<li><button>M</button></li><li class='disabled'><button>L</button></li><li><button>S</button></li>"
    product = spark.createDataFrame(
        [(k, 10 + k, f"u{k}", f"u{k}", *[""] * 6, f"n{k}", "10€", k != 4, 0, old, then if k != 5 else None) for k in range(1, 7)],
        schemas.PRODUCT)
    page = spark.createDataFrame([(10 + k, f"u{k}", old, None, True, 7, 0) for k in range(1, 6)], schemas.PAGE)
    size = spark.createDataFrame([(1, 1, False, "M"), (2, 1, True, "L"), (3, 1, True, "XL"), (4, 1, False, "L")], schemas.SIZE)
    fetches = [("u1", SHOWN.format("n1", "20 €", sizes), None, new), ("u2", SHOWN.format("x", "1€", ""), None, old),
               ("u3", "<p>gone</p>", None, new), ("u4", SHOWN.format("x", "1€", ""), None, new),
               ("u5", SHOWN.format("n5", "10€", ""), None, then), ("u6", SHOWN.format("x", "1€", ""), None, new)]
    snapshot = spark.createDataFrame(fetches, schemas.SNAPSHOT)
    done = refresh.refresh_products(page, product, size, snapshot, new)
    changes = refresh.change_set(page, product, size, done, 90.0, 500.0)
    assert [tuple(row) for row in changes.collect()] == [
        (1, 7, ["price_cleaned"], "1400", "2300", 2, 3, ["S"], ["M"], ["L"])]
    feed = refresh.partial_feed(page, done.product, done.size, changes, "", 90.0, 500.0)
    assert {row.product_id for row in feed.collect()} == {None, 1}
    kept = "id not in (1, 5)"
    assert product.filter(kept).exceptAll(done.product).isEmpty() and done.product.count() == 6
    again = refresh.refresh_products(page, done.product, done.size, snapshot, new)
    assert refresh.change_set(page, done.product, done.size, again, 90.0, 500.0).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_second_refresh_changes_nothing(spark, folder):
    c = Catalog(spark, data_dir(folder))
    now = pd.Timestamp("2026-06-15", tz="UTC").to_pydatetime()
    first = refresh.refresh_products(c.page, c.product, c.size, c.snapshot, now)
    changes = refresh.change_set(c.page, c.product, c.size, first, 90.0, 500.0)
    assert spark_rows(changes) == spark_rows(jobs.catalog_refresh(spark, data_dir(folder))) and not changes.isEmpty()
    second = refresh.refresh_products(c.page, first.product, first.size, c.snapshot, now)
    assert refresh.change_set(c.page, first.product, first.size, second, 90.0, 500.0).isEmpty()
