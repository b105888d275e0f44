from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

from vitrina import jobs
from vitrina.operators import feed
from vitrina.plans import export

from conftest import data_dir


def test_csv_round_trip_and_quoting(spark):
    category = spark.createDataFrame([(1, "c")], "id long, url string")
    page = spark.createDataFrame([(10, 1)], "id long, category_id long")
    # made-up product with quotes, commas and surrounding spaces in unsanitised fields
    product = spark.createDataFrame([
        (5, 10, 'N "x"', "", "12.00€", ' F"1, ', 'Acme "Co"', "slug", "", "", "")],
        "id long, page_id long, name string, colors string, price_cleaned string, "
        "front_picture string, manufacturer string, name_url string, back_picture string, "
        "description_html string, description_text string")
    size = spark.createDataFrame([], "id long, product_id long, available boolean, value string")
    rows = feed.shop_feed(category, page, product, size, None, "", 1, 0)
    out = os.path.join(tempfile.mkdtemp(prefix="feed-"), "csv")
    export.write_feed_csv(rows, out)
    files = glob.glob(os.path.join(out, "category_id=1", "*.csv"))
    assert len(files) == 1
    raw = open(files[0], encoding="utf-8", newline="").read()
    assert raw.startswith('"Наименование","Наименование артикула"')
    assert "\r" not in raw and raw.endswith("\n")
    parsed = list(csv.reader(io.StringIO(raw)))
    assert len(parsed) == 3 + 3 and all(len(r) == 39 for r in parsed)
    parent = parsed[3]
    assert parent[0] == "N 'x'" and parent[25] == 'Acme "Co"' and parent[37] == ' F"1, '
    assert '"Acme ""Co"""' in raw
    assert parsed[-1] == [""] * 39


def test_one_file_per_category_in_feed_order(spark):
    root = data_dir("sf0.01")
    files = jobs.shop_feed_csv(spark, root).toPandas()
    counts = {r.category_id: r.rows for r in jobs.feed_row_counts(spark, root).collect()}
    assert files.category_id.is_unique
    assert dict(zip(files.category_id, files.rows)) == counts
    hot = files[files.category_id == 7].file.iloc[0].replace("file:", "")
    lines = list(csv.reader(open(hot, encoding="utf-8", newline="")))
    expected = jobs.shop_feed(spark, root).filter("category_id = 7").collect()
    assert [r[0] for r in lines] == [r.name for r in expected]
    assert [r[36] for r in lines] == [r.size for r in expected]


def test_request_exports(spark):
    root = data_dir("sf0.01")
    rows = jobs.feed_request_exports(spark, root)
    reqs = {r.request_no: r for r in export.numbered_requests(
        spark.read.parquet(f"{root}/feed_request.parquet"),
        spark.read.parquet(f"{root}/category.parquet")).collect()}
    counts = {r.category_id: r.rows for r in jobs.feed_row_counts(spark, root).collect()}
    got = {r.request_no: r["count"] for r in rows.groupBy("request_no").count().collect()}
    for no, req in reqs.items():
        if req.param_error:
            assert no not in got
        elif not req.known:
            assert got[no] == 3
        else:
            assert got[no] == counts[req.category_id]


def test_request_exports_match_sql(spark):
    from conftest import assert_same, duck
    for folder in ("sf0.01", "odd"):
        root = data_dir(folder)
        assert_same(jobs.feed_request_exports(spark, root), duck(root), export.REQUEST_EXPORTS_SQL)


def test_split_parts_concatenate_to_the_feed(spark):
    root = data_dir("sf0.01")
    rows = jobs._feed(jobs._catalog(spark, root))
    out = os.path.join(tempfile.mkdtemp(prefix="feed-parts-"), "csv")
    export.write_feed_csv(rows, out, parts=16)
    hot = sorted(glob.glob(os.path.join(out, "category_id=7", "*.csv")))
    assert len(hot) > 1
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in hot)
    lines = list(csv.reader(io.StringIO(text)))
    expected = jobs.shop_feed(spark, root).filter("category_id = 7").collect()
    assert [r[0] for r in lines] == [r.name for r in expected]
    assert [r[36] for r in lines] == [r.size for r in expected]
