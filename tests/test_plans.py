"""Plan checks: no cartesian products, no row-at-a-time Python, pushed-down scans."""

from __future__ import annotations

import pytest

from vitrina import jobs

from conftest import data_dir

NO_PYTHON = ["category_progress", "status_json", "category_dashboard", "shop_feed",
             "feed_parent_rows", "feed_variant_rows", "feed_row_counts", "product_size_summary",
             "product_price_conversion", "price_stats_by_category", "approx_price_quantiles",
             "currency_mix", "manufacturer_summary", "top_manufacturers",
             "size_availability_by_category", "listing_pages", "product_frontier",
             "stale_products", "crawl_daily_counts", "seed_acceptance", "feed_request_params",
             "snapshot_latest", "constraint_audit", "cross_listed_products",
             "category_hierarchy", "feed_request_exports"]
PARSING = ["product_extract", "size_availability", "category_meta_extract",
           "listing_link_extract", "product_changes", "ingest_backlog", "discovery_yield"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", PARSING)
def test_parsing_only_through_arrow_batches(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "MapInPandas" in plan


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """The plans of all tables that a job checkpoints."""
    plans = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: plans.append(_plan(df)) or checkpoint(df, *a, **k))
    return plans


def test_withdrawal_parses_each_page_once(spark, checkpointed):
    jobs.catalog_withdrawal(spark, data_dir("sf0.001"))
    assert sum(plan.count("ArrowEvalPython") for plan in checkpointed) == 1
    assert not any("CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan for plan in checkpointed)
    parsing = next(plan for plan in checkpointed if "ArrowEvalPython" in plan)
    assert "html_after_click" not in parsing and "IsNotNull(html)" in parsing


@pytest.mark.parametrize("name", ["price_history", "availability_history"])
def test_histories_parse_each_page_once(spark, name, checkpointed):
    plans = checkpointed
    plans.append(_plan(getattr(jobs, name)(spark, data_dir("sf0.001"))))
    assert sum(plan.count("MapInPandas") for plan in plans) == 1 and "MapInPandas" not in plans[-1]
    assert not any("BatchEvalPython" in plan or "CartesianProduct" in plan for plan in plans)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.category_progress(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,category_id:bigint>" in plan
    prices = _plan(jobs.product_price_conversion(spark, data_dir("sf0.01")))
    assert "description_html" not in prices


def test_pending_filter_reaches_the_scan(spark):
    plan = _plan(jobs.product_frontier(spark, data_dir("sf0.01")))
    assert "Not(EqualTo(is_done,true))" in plan
