from __future__ import annotations

import datetime as dt

import pytest

from vitrina import jobs
from vitrina.operators import reports
from vitrina.schemas import CATEGORY

from conftest import assert_same, data_dir, duck

NOW = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_appends_with_defaults(spark, folder):
    root = data_dir(folder)
    before = spark.read.parquet(f"{root}/category.parquet")
    requests = spark.read.parquet(f"{root}/crawl_request.parquet")
    top = before.agg({"id": "max"}).collect()[0][0]
    after = jobs.category_seed(spark, root)
    added = after.filter(after.id > top).collect()
    assert len(added) == requests.filter("url <> ''").count()
    assert after.count() == before.count() + len(added)
    assert after.select("id").distinct().count() == after.count()
    assert all(r.title == "" and r.last_page == 1 and r.priority == 0 and r.retry == 0
               and r.is_done is False and r.updated_at is None for r in added)
    assert sorted(r.url for r in added) == sorted(
        r.url for r in requests.filter("url <> ''").collect())
    # existing rows unchanged
    assert before.subtract(after.filter(after.id <= top)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mark_done_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.category_mark_done(spark, root), duck(root), reports.CATEGORY_MARK_DONE_SQL)


def test_new_ids_follow_key_order(spark):
    from vitrina.operators.ids import assign_ids
    rows = [(c, f"u{(c * 37 + i * 11) % 97}") for c in range(1, 6) for i in range(40)]
    new = spark.createDataFrame(rows, "category_id long, url string").distinct()
    got = {(r.category_id, r.url): r.id for r in
           assign_ids(new, ["category_id", "url"], 1000, partitions=7).collect()}
    ordered = sorted(got)
    assert [got[k] for k in ordered] == list(range(1001, 1001 + len(ordered)))
