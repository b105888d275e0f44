"""Streams equal batch jobs over the whole table, across batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from vitrina import jobs
from vitrina.operators import reports
from vitrina.sources.store import CatalogStore
from vitrina.streaming import monitor

from conftest import data_dir, spark_rows

NOW = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
TABLES = ("category", "page", "product", "size", "crawl_request", "feed_request",
          "removal_request")


@pytest.fixture(scope="module")
def split(spark):
    """Snapshot rows in file order over three files, the first one repeated as a fourth."""
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="streams-")
    table = pq.read_table(f"{root}/snapshot.parquet")
    n = table.num_rows
    chunks = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    chunks.append(chunks[0])
    parts = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(work, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        parts.append(path)
    catalog = os.path.join(work, "catalog")
    os.makedirs(os.path.join(catalog, "snapshot.parquet"))
    for name in TABLES:
        os.symlink(f"{root}/{name}.parquet", os.path.join(catalog, f"{name}.parquet"))
    for path in parts:
        shutil.copy(path, os.path.join(catalog, "snapshot.parquet"))
    return work, parts, catalog


def _run_in_two_halves(split, start):
    """Run a stream on the first two files, stop, then restart with the rest."""
    work, parts, catalog = split
    source = tempfile.mkdtemp(prefix="source-", dir=work)
    store_root = tempfile.mkdtemp(prefix="store-", dir=work)
    for path in parts[:2]:
        shutil.copy(path, source)
    query, store = start(source, catalog, store_root)
    query.awaitTermination()
    first = store.version()
    for path in parts[2:]:
        shutil.copy(path, source)
    query, store = start(source, catalog, store_root)
    query.awaitTermination()
    assert store.version() > first
    return store


def test_progress_stream_follows_versions(spark, split):
    work, _, catalog = split
    watched = CatalogStore(spark, tempfile.mkdtemp(prefix="watched-", dir=work))
    watched.register({n: catalog for n in ("category", "page", "product", "size")})
    out = tempfile.mkdtemp(prefix="progress-", dir=work)
    query, store = monitor.progress(spark, watched.root, out, trigger=None)
    query.awaitTermination()
    ingested = jobs.product_ingest(spark, catalog)
    pages = jobs.page_done_marking(spark, catalog)
    watched.commit({"product": ingested, "page": pages})
    query, store = monitor.progress(spark, watched.root, out, trigger=None)
    query.awaitTermination()
    want = reports.category_progress(watched.read("page"), watched.read("product"))
    assert spark_rows(store.read("progress")) == spark_rows(want)
    status = store.read("status").collect()[0].status
    assert status.startswith('{"is_done":{')
    published = spark.read.text(f"{store.root}/status.json").collect()
    assert [r.value for r in published] == [status]
