"""Every job runs to completion on the odd tables (nulls, repeated rows, repeated keys)."""

import inspect

import pytest

from trendrank import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/odd")
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
