"""Every job runs over the small tables and returns uniquely named columns."""

import inspect

import pytest

from cohortmetrics.plans import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, small_tables_dir, name):
    df = getattr(jobs, name)(spark, small_tables_dir)
    assert len(set(df.columns)) == len(df.columns)
    assert df.count() > 0
