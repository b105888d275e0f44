"""Histories, quarantine and crawl reports against per-row readings."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from vitrina import jobs
from vitrina.functions import html as H
from vitrina.operators import audit

from conftest import assert_same, data_dir, duck, rows_of, spark_rows


def _considered(root):
    """Ready fetches of page URLs, one per (url, fetched_at), greatest html kept."""
    snap = pd.read_parquet(f"{root}/snapshot.parquet")
    page_urls = set(pd.read_parquet(f"{root}/page.parquet").url)
    snap = snap[snap.html.notna() & snap.url.isin(page_urls)]
    out = []
    for r in snap.itertuples():
        root_el = H.parse(r.html)
        if not H.Selector(".ContentAreaWrapper").select(root_el):
            continue
        price = H.Selector(".PriceArea .Price").select(root_el, first=True)
        text = H.element_text(price[0]) if price else ""
        labels = [H.element_text(e) for e in H.Selector(".ICVariationSelect li > button").select(root_el)]
        off = {H.element_text(e) for e in H.Selector(".ICVariationSelect li.disabled > button").select(root_el)}
        out.append((r.url, r.fetched_at, r.html, text.replace(" ", "").replace(",", ".")[:2044], labels, off))
    frame = pd.DataFrame(out, columns=["url", "fetched_at", "html", "price", "labels", "off"])
    frame = frame.sort_values(["url", "fetched_at", "html"]).groupby(["url", "fetched_at"]).tail(1)
    return frame.sort_values(["url", "fetched_at"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_python(spark, folder):
    root = data_dir(folder)
    rows = []
    for url, group in _considered(root).groupby("url"):
        prev = None
        for r in group.itertuples():
            if prev is None or r.price != prev:
                rows.append((url, r.fetched_at, r.price, prev))
            prev = r.price
    want = pd.DataFrame(rows, columns=["url", "fetched_at", "price_cleaned", "previous_price"])
    assert spark_rows(jobs.price_history(spark, root)) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_availability_history_matches_python(spark, folder):
    root = data_dir(folder)
    rows = []
    for url, group in _considered(root).groupby("url"):
        last = {}
        for r in group.itertuples():
            for label in dict.fromkeys(r.labels):
                available = label not in r.off
                if label not in last or last[label] != available:
                    rows.append((url, label, r.fetched_at, available, last.get(label)))
                last[label] = available
    want = pd.DataFrame(rows, columns=["url", "value", "fetched_at", "available", "previous"])
    got = jobs.availability_history(spark, root)
    assert spark_rows(got) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, folder):
    root = data_dir(folder)
    snap = pd.read_parquet(f"{root}/snapshot.parquet")
    page_urls = set(pd.read_parquet(f"{root}/page.parquet").url)
    seen = set()
    counts: dict = {}
    for r in snap.itertuples():
        key = (r.url, r.html, r.html_after_click, r.fetched_at)
        if r.html is None:
            reason = "null_html"
        elif key in seen:
            reason = "duplicate"
        else:
            seen.add(key)
            if not re.search(r"</html>$", r.html.rstrip(), re.I):
                reason = "truncated"
            elif r.url in page_urls:
                el = H.parse(r.html)
                if not H.Selector(".ContentAreaWrapper").select(el):
                    reason = "no_product"
                else:
                    price = H.Selector(".PriceArea .Price").select(el, first=True)
                    text = (H.element_text(price[0]) if price else "").replace(" ", "").replace(",", ".")
                    bad = False
                    for mark, chars in (("€", "€"), ("руб.", "руб.")):
                        if mark in text:
                            x = text.strip(chars).strip()
                            bad = not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x)
                            break
                    reason = "bad_price" if bad else None
            else:
                reason = None
        if reason:
            k = (r.url, r.fetched_at, reason)
            counts[k] = counts.get(k, 0) + 1
    want = pd.DataFrame([(*k, v) for k, v in counts.items()],
                        columns=["url", "fetched_at", "reason", "rows"])
    assert spark_rows(jobs.snapshot_quarantine(spark, root)) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, folder):
    root = data_dir(folder)
    got = jobs.constraint_audit(spark, root)
    assert got.count() == 18
    assert_same(got, duck(root), audit.CONSTRAINT_AUDIT_SQL)


def test_backlog_law(spark, sf001):
    rows = jobs.ingest_backlog(spark, sf001).collect()
    assert rows and all(r.pending == r.stored + r.ready + r.not_ready + r.missing for r in rows)
    pending = pd.read_parquet(f"{sf001}/page.parquet").query("not is_done")
    assert sum(r.pending for r in rows) == len(pending)


def test_discovery_yield_law(spark, sf001):
    per_category = {r.category_id: r.new_links for r in jobs.discovery_yield(spark, sf001).collect()}
    page = pd.read_parquet(f"{sf001}/page.parquet")
    added = jobs.link_discovery(spark, sf001).toPandas()
    added = added[added.id > page.id.max()].groupby("category_id").size().to_dict()
    assert {k: v for k, v in per_category.items() if v} == added
