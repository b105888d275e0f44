from __future__ import annotations

import json

import pytest

from vitrina import jobs
from vitrina.operators import reports

from conftest import assert_same, duck

REPORTS = [
    ("category_progress", reports.CATEGORY_PROGRESS_SQL),
    ("category_dashboard", reports.CATEGORY_DASHBOARD_SQL),
    ("category_list", reports.CATEGORY_LIST_SQL),
    ("pending_categories", reports.PENDING_CATEGORIES_SQL),
    ("exportable_categories", reports.EXPORTABLE_CATEGORIES_SQL),
    ("category_url_duplicates", reports.CATEGORY_URL_DUPLICATES_SQL),
    ("cross_listed_products", reports.CROSS_LISTED_PRODUCTS_SQL),
    ("category_mark_done", reports.CATEGORY_MARK_DONE_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, sql, folder):
    from conftest import data_dir
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)


def test_progress_laws(spark, sf001):
    rows = jobs.category_progress(spark, sf001).collect()
    pages = spark.read.parquet(f"{sf001}/page.parquet").count()
    assert all(0 <= r.done <= r.total for r in rows)
    assert sum(r.total for r in rows) >= pages


def test_progress_rounding(spark):
    df = spark.createDataFrame([(1, 1, 8), (2, 23, 40), (3, 0, 5)], "c long, d long, t long")
    from vitrina.functions.text import progress_pct
    got = {r.c: r.p for r in df.select("c", progress_pct("d", "t").alias("p")).collect()}
    assert got == {1: 13, 2: 57, 3: 0}


def test_status_json_document(spark, sf001):
    text = jobs.status_json(spark, sf001).collect()
    assert len(text) == 1
    doc = json.loads(text[0].status)
    assert list(doc) == ["is_done", "all"]
    progress = {r.category_id: r for r in jobs.category_progress(spark, sf001).collect()}
    assert {int(k): v for k, v in doc["all"].items()} == {k: r.total for k, r in progress.items()}
    assert {int(k): v for k, v in doc["is_done"].items()} == {
        k: r.done for k, r in progress.items() if r.done > 0}
    assert [int(k) for k in doc["all"]] == sorted(int(k) for k in doc["all"])
    assert " " not in text[0].status


def test_status_json_empty(spark):
    page = spark.createDataFrame([], "id long, category_id long")
    product = spark.createDataFrame([], "page_id long, is_done boolean")
    doc = reports.status_json(reports.category_progress(page, product)).collect()
    assert doc[0].status == '{"is_done":{},"all":{}}'


def test_category_hierarchy(spark):
    category = spark.createDataFrame(
        [(1, "A,B"), (2, "A,B,C"), (3, "A"), (4, ""), (5, "A,B")], "id long, title string")
    got = {r.path: (r.depth, r.parent, r.categories, r.below)
           for r in reports.category_hierarchy(category).collect()}
    assert got == {"A": (1, None, 1, 4), "A,B": (2, "A", 2, 3), "A,B,C": (3, "A,B", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_and_price_errors_match_sql(spark, folder):
    from conftest import data_dir
    from vitrina.operators import analytics
    root = data_dir(folder)
    assert_same(jobs.category_progress_labels(spark, root), duck(root),
                reports.CATEGORY_PROGRESS_LABELS_SQL)
    assert_same(jobs.product_price_errors(spark, root), duck(root),
                analytics.product_price_errors_sql(90.0, 500.0))


def test_split_counts_agree_with_progress(spark, sf001):
    page = spark.read.parquet(f"{sf001}/page.parquet")
    product = spark.read.parquet(f"{sf001}/product.parquet")
    progress = {r.category_id: (r.done, r.total) for r in reports.category_progress(page, product).collect()}
    done = {r.category_id: r.done for r in reports.done_count(page, product).collect()}
    total = {r.category_id: r.total for r in reports.total_count(page, product).collect()}
    assert total == {k: v[1] for k, v in progress.items()}
    assert done == {k: v[0] for k, v in progress.items() if v[0] > 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hierarchy_matches_sql(spark, folder):
    from conftest import data_dir
    root = data_dir(folder)
    assert_same(jobs.category_hierarchy(spark, root), duck(root), reports.CATEGORY_HIERARCHY_SQL)


def test_approx_distinct_links_within_bound(spark, sf001):
    from pyspark.sql import functions as F
    exact = {r.category_id: r.n for r in spark.read.parquet(f"{sf001}/page.parquet")
             .groupBy("category_id").agg(F.count_distinct("url").alias("n")).collect()}
    got = {r.category_id: r.urls for r in jobs.approx_distinct_links(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_rule(spark, sf001):
    import math
    from vitrina.operators import analytics
    page = spark.read.parquet(f"{sf001}/page.parquet")
    product = spark.read.parquet(f"{sf001}/product.parquet")
    values = {}
    for r in analytics._converted_products(product, page, 90.0, 500.0).collect():
        values.setdefault(r.category_id, []).append(r.value)
    rows = jobs.approx_price_quantiles(spark, sf001).collect()
    assert {r.category_id for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.category_id])
        n = len(xs)
        assert r.products == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_random_page_batch(spark, sf001):
    from vitrina.operators import analytics
    page = spark.read.parquet(f"{sf001}/page.parquet")
    pending = {r.id for r in page.filter("NOT is_done").collect()}
    first = [tuple(r) for r in analytics.random_page_batch(page, 10, 1).collect()]
    again = [tuple(r) for r in analytics.random_page_batch(page, 10, 1).collect()]
    other = [tuple(r) for r in analytics.random_page_batch(page, 10, 2).collect()]
    assert len(first) == 10 == len({r[0] for r in first}) and {r[0] for r in first} <= pending
    assert sorted(first) == sorted(again) and sorted(first) != sorted(other)
    small = page.filter("NOT is_done").limit(3)
    assert analytics.random_page_batch(small, 10, 5).count() == 3
    seen = set()
    for seed in range(300):
        seen |= {r.id for r in analytics.random_page_batch(small, 1, seed).collect()}
    assert len(seen) == 3


def test_daily_counts_use_utc_days(spark, sf001):
    from conftest import duck, spark_rows, duck_rows
    from vitrina.operators import analytics
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
    try:
        got = [r for r in jobs.crawl_daily_counts(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = duck(sf001).execute(analytics.CRAWL_DAILY_COUNTS_SQL).fetchall()
    assert sorted((r.day, r.kind, r.rows, r.failed) for r in got) == sorted(
        (w[0], w[1], w[2], w[3]) for w in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_json_matches_sql(spark, folder):
    from conftest import data_dir
    root = data_dir(folder)
    assert_same(jobs.status_json(spark, root), duck(root), reports.STATUS_JSON_SQL)
