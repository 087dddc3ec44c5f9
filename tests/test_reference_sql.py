"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from cohortmetrics.plans import jobs
from cohortmetrics.plans.reference_sql import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck_connection(tables_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, con, name):
    df = getattr(jobs, name)(spark, tables_dir)
    columns = [c for c in df.columns if c != "last_updated"]
    got = spark_rows(df, columns)
    want = duck_rows(con, reference_sql(name), columns)
    assert got == want, diff(got, want)


def test_every_sql_has_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name))
