"""Every named job runs to completion on tables with nulls, repeats and duplicate keys."""

from __future__ import annotations

import inspect

import pytest

from vitrina import jobs

from conftest import data_dir

NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def test_jobs_are_found():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert df.columns
    df.write.format("noop").mode("overwrite").save()
