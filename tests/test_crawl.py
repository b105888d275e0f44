"""Crawl stages against a plain per-row reading of the same tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from vitrina import jobs
from vitrina.functions import html as H

from conftest import data_dir, spark_rows, rows_of

BASE = "https://www.ride-gear.example/shop/ru_RU/"
LINK = "https://www.ride-gear.example/shop/ru_RU"
NOW = pd.Timestamp("2026-06-15", tz="UTC")


def _newest(root):
    snap = pd.read_parquet(f"{root}/snapshot.parquet")
    snap = snap[snap.html.notna()].sort_values(["url", "fetched_at", "html"])
    return {r.url: r for r in snap.groupby("url").tail(1).itertuples()}


def _pending(c):
    return (~c.is_done) | c.updated_at.isna()


def _meta(url, html):
    root = H.parse(html)
    anchors = H.Selector('li > a[rel="next"]').select(root)
    labels = [H.leading_text(a) for a in anchors]
    hrefs = [a.attrs.get("href") for a in anchors]
    crumbs = [H.leading_text(c) for c in
              H.Selector('span[itemprop="itemListElement"] span[itemprop="name"]').select(root)]
    if not anchors:
        last, prefix = 1, url
    else:
        if len(labels) == 1 or labels[-2] is None or not re.fullmatch(r"[+-]?[0-9]+", labels[-2].strip(" ")):
            return None
        last = int(labels[-2])
        m = re.fullmatch(r"(.*page=)[0-9]+", hrefs[0] or "", re.I | re.S)
        if not m:
            return None
        prefix = BASE + m.group(1)
    kept = [c for c in crumbs if c is not None][1:]
    return last, prefix, kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_matches_python(spark, folder):
    root = data_dir(folder)
    category = pd.read_parquet(f"{root}/category.parquet")
    newest = _newest(root)
    want = category.copy()
    for i, row in category[_pending(category)].iterrows():
        doc = newest.get(row.url)
        if doc is None:
            continue
        meta = _meta(row.url, doc.html)
        if meta is None:
            continue
        last, prefix, crumbs = meta
        if last != 0 and prefix != "" and crumbs:
            want.loc[i, ["title", "url", "last_page", "updated_at"]] = [",".join(crumbs), prefix, last, NOW]
    got = spark_rows(jobs.category_enrich(spark, root).select(*category.columns))
    assert got == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_discovery_matches_python(spark, folder):
    root = data_dir(folder)
    category = pd.read_parquet(f"{root}/category.parquet")
    page = pd.read_parquet(f"{root}/page.parquet")
    newest = _newest(root)
    sel = H.Selector(".CategoryProducts .InfoArea .ImageArea > a")
    known = set(zip(page.category_id, page.url))
    found = set()
    for row in category[_pending(category) & (category.last_page >= 1)].itertuples():
        for k in range(1, row.last_page + 1):
            listing = row.url if row.last_page == 1 else f"{row.url}{k}"
            doc = newest.get(listing)
            if doc is None:
                continue
            for a in sel.select(H.parse(doc.html)):
                link = LINK + a.attrs.get("href", "")
                if (row.id, link) not in known:
                    found.add((row.id, link))
    got = jobs.link_discovery(spark, root).toPandas()
    top = page.id.max()
    new = got[got.id > top]
    assert set(zip(new.category_id, new.url)) == found
    assert len(new) == len(found) and got.id.is_unique
    assert (~new.is_done).all() and new.updated_at.isna().all() and (new.retry == 0).all()
    old = got[got.id <= top].sort_values("id").reset_index(drop=True)
    assert rows_of(old[page.columns]) == rows_of(page.sort_values("id").reset_index(drop=True))


def _record(url, html, after):
    root = H.parse(html)
    if not H.Selector(".ContentAreaWrapper").select(root):
        return None

    def text(css):
        found = H.Selector(css).select(root)
        return H.element_text(found[0]) if found else ""

    desc = H.Selector('.description[itemprop="description"]').select(root)
    img = H.Selector("#ICImageMediumLarge").select(root)
    back = ""
    if after is not None:
        clicked = H.Selector("#ICImageMediumLarge").select(H.parse(after))
        back = clicked[0].attrs.get("src", "") if clicked else ""
    return {
        "name_url": url.rsplit("/", 1)[-1][:2044],
        "back_picture": back[:2044],
        "colors": text(".ICVariationSelect .Headline.image .Bold.Value")[:2044],
        "description_html": (H.inner_html(desc[0], html) if desc else "")[:5000],
        "description_text": (H.element_text(desc[0]) if desc else "")[:5000],
        "front_picture": (img[0].attrs.get("src", "") if img else "")[:2044],
        "manufacturer": text('.ICProductVariationArea [itemprop="manufacturer"]')[:2044],
        "name": text('.ICProductVariationArea [itemprop="name"]')[:2044],
        "price_cleaned": text(".PriceArea .Price").replace(" ", "").replace(",", ".")[:2044],
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_ingest_matches_python(spark, folder):
    root = data_dir(folder)
    page = pd.read_parquet(f"{root}/page.parquet")
    product = pd.read_parquet(f"{root}/product.parquet")
    newest = _newest(root)
    finished = set(zip(product[product.is_done].page_id, product[product.is_done].url))
    want = {(r.url, r.page_id): r._asdict() for r in product.itertuples(index=False)}
    for p in page[~page.is_done].itertuples():
        if (p.id, p.url) in finished or p.url not in newest:
            continue
        doc = newest[p.url]
        rec = _record(p.url, doc.html, doc.html_after_click)
        if rec is None:
            continue
        key = (p.url, p.id)
        if key in want:
            want[key].update(rec, is_done=True, updated_at=NOW)
        else:
            want[key] = dict(rec, url=p.url, page_id=p.id, is_done=True, retry=0,
                             created_at=NOW, updated_at=None, id=None)
    cols = [c for c in product.columns if c != "id"]
    expected = pd.DataFrame(list(want.values()))[cols]
    expected["created_at"] = pd.to_datetime(expected["created_at"], utc=True)
    expected["updated_at"] = pd.to_datetime(expected["updated_at"], utc=True)
    got = jobs.product_ingest(spark, root)
    assert spark_rows(got.select(*cols)) == rows_of(expected)
    assert got.select("id").distinct().count() == got.count() == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_ingest_matches_python(spark, folder):
    root = data_dir(folder)
    page = pd.read_parquet(f"{root}/page.parquet")
    product = pd.read_parquet(f"{root}/product.parquet")
    size = pd.read_parquet(f"{root}/size.parquet")
    newest = _newest(root)
    finished = set(zip(product[product.is_done].page_id, product[product.is_done].url))
    labels = {}
    for p in page[~page.is_done].itertuples():
        if (p.id, p.url) in finished or p.url not in newest:
            continue
        el = H.parse(newest[p.url].html)
        if not H.Selector(".ContentAreaWrapper").select(el):
            continue
        shown = [H.element_text(e) for e in H.Selector(".ICVariationSelect li > button").select(el)]
        off = {H.element_text(e) for e in H.Selector(".ICVariationSelect li.disabled > button").select(el)}
        labels[(p.id, p.url)] = {v: v not in off for v in shown}
    products = jobs.product_ingest(spark, root).toPandas()
    key_of = {r.id: (r.page_id, r.url) for r in products.itertuples()}
    want = {}
    for r in size.itertuples():
        if r.product_id in key_of:
            want[(*key_of[r.product_id], r.value)] = r.available
    for (page_id, url), seen in labels.items():
        for value, available in seen.items():
            want[(page_id, url, value)] = available
    got = {(r.page_id, r.url, r.value): r.available for r in jobs.size_ingest(spark, root).collect()}
    assert got == want
