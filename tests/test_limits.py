"""Values and pages beyond usual sizes come through whole."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vitrina import jobs
from vitrina.functions.prices import convert_price
from vitrina.operators import extract, quarantine
from vitrina.sources.catalog import Catalog


def test_deeply_nested_page_is_read_whole(spark):
    # Made-up page whose description nests 5,000 tags.
    deep = "<span>" * 5000 + "inside" + "</span>" * 5000
    html = ('<div class="ContentAreaWrapper"><div class="ICProductVariationArea"><b itemprop="name">Jacket</b></div>'
            f'<div class="description" itemprop="description">{deep}</div>'
            '<ul class="ICVariationSelect"><li><button>M</button></li></ul></div>')
    docs = spark.createDataFrame([("http://shop.example/a", html, None)],
                                 "url string, html string, html_after_click string")
    record = extract.parse_products(docs).first()
    assert record.error is None and record.ready and record.name == "Jacket"
    assert record.description_text == "inside" and record.size_labels == ["M"]
    found = extract.select_elements(docs, {"text": (".description", True)}).first()
    assert found.text == "inside" and found.error is None


def test_workers_get_few_large_pages_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(extract, "SLICE", 1_000_000)  # to see batches as they come
    pages = spark.range(0, 3000, numPartitions=1).select(F.repeat(F.lit("x"), 10_000).alias("html"))

    def total(batches):
        for batch in batches:
            yield pd.DataFrame({"bytes": [batch["html"].str.len().sum()]})

    sizes = [row.bytes for row in extract.parse_pages(pages, total, "bytes long").collect()]
    assert sum(sizes) == 30_000_000 and max(sizes) < 10_000_000


def test_record_with_an_error_is_no_product(spark):
    rows = spark.createDataFrame([("a", True, None), ("b", True, "ValueError: x"), ("c", False, None)],
                                 "url string, ready boolean, error string")
    assert [r.url for r in extract.ready_products(rows).collect()] == ["a"]


@pytest.mark.parametrize("price, text", [("1e20€", "1" + "0" * 20), ("12.2€", "13"), ("-0.5руб.", "0")])
def test_prices_of_any_size_convert(spark, price, text):
    value, error = convert_price(F.lit(price))
    row = spark.range(1).select(value.alias("value"), error.alias("error")).first()
    assert row.value == text and not row.error


def test_one_csv_file_per_category_with_joins_decided_at_run_time(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "10485760"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        files = jobs.shop_feed_csv(spark, data_dir("sf0.001")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    want = {r.category_id: r.rows for r in jobs.feed_row_counts(spark, data_dir("sf0.001")).collect()}
    assert len(files) == len(want) and {f.category_id: f.rows for f in files} == want


def _parse_stages(frame) -> int:
    text = io.StringIO()
    with redirect_stdout(text):
        frame.explain()
    return text.getvalue().count("MapInPandas")


def test_quarantine_parses_each_page_once(spark):
    c = Catalog(spark, data_dir("sf0.001"))
    classified = quarantine.classify_snapshots(c.snapshot, c.page)
    assert _parse_stages(quarantine.snapshot_quarantine(classified)) == 1
