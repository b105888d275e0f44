from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from vitrina.session import build_session

CATALOG_TABLES = ("category", "page", "product", "size", "snapshot", "crawl_request",
                  "feed_request", "removal_request")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitrina-tests-")
    session = build_session(
        "local[8]", app_name="vitrina-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOG_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        return (value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value).isoformat()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for record in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    pdf = df.toPandas()
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            pdf[name] = pd.to_datetime(pdf[name]).dt.tz_localize("UTC")
    return rows_of(pdf)


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchdf())


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
