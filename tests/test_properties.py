"""Run-shape properties of the published rows."""

import datetime as dt

from compare import spark_rows
from pyspark.sql import functions as F

from cohortmetrics.plans.report import backfill_rows, daily_report_rows, published_rows
from cohortmetrics.sources import load_logs

RUN_AT = dt.datetime(2025, 9, 1, 6, tzinfo=dt.timezone.utc)
DAYS = [dt.date(2025, 6, d) for d in range(2, 10)]


def test_range_equals_union_of_single_dates(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    whole = backfill_rows(logs, DAYS[0], RUN_AT, DAYS[-1])
    parts = [daily_report_rows(logs, dt.date(2025, 9, 1), RUN_AT, report_date=d) for d in DAYS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert spark_rows(whole, whole.columns) == spark_rows(union, whole.columns)


def test_one_tenant_run_equals_its_rows_in_a_full_run(spark, small_tables_dir):
    full = published_rows(load_logs(spark, small_tables_dir), DAYS[0], DAYS[-1], RUN_AT)
    tenant = full.groupBy("org_id").count().orderBy(F.desc("count")).first().org_id
    alone = published_rows(load_logs(spark, small_tables_dir, tenants=[tenant]), DAYS[0], DAYS[-1], RUN_AT)
    mine = full.where(F.col("org_id") == tenant)
    assert spark_rows(alone, full.columns) == spark_rows(mine, full.columns)


def test_explicit_weekend_date_publishes_nothing(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    assert daily_report_rows(logs, dt.date(2025, 9, 1), RUN_AT, report_date=dt.date(2025, 6, 7)).count() == 0


def test_reversed_range_is_empty(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    assert backfill_rows(logs, DAYS[-1], RUN_AT, DAYS[0]).count() == 0


def test_denial_value_never_exceeds_total(spark, small_tables_dir):
    rows = backfill_rows(load_logs(spark, small_tables_dir), dt.date(2025, 3, 3), RUN_AT, dt.date(2025, 8, 29))
    assert rows.where(F.col("denial_value_usd") > F.col("total_scans_value_usd")).count() == 0


def test_run_date_spine(spark, small_tables_dir):
    from cohortmetrics.plans.report import run_date_spine

    logs = load_logs(spark, small_tables_dir)
    spine = run_date_spine(logs, dt.date(2025, 9, 1), dt.date(2025, 3, 3), dt.date(2025, 3, 9))
    tenants = logs.orders.where("org_id IS NOT NULL").select("org_id").distinct().count()
    per_mode = {r["mode"]: r["count"] for r in spine.groupBy("mode").count().collect()}
    # 2025-08-03 is a Sunday: the rolling window holds the 21 weekdays 2025-08-04 .. 2025-09-01.
    assert per_mode == {"daily": tenants, "rolling": 21 * tenants, "backfill": 5 * tenants}
    daily = {r.report_date for r in spine.where("mode = 'daily'").collect()}
    assert daily == {dt.date(2025, 8, 29)}


def test_lookback_boundaries(spark, small_tables_dir):
    from pyspark.sql import functions as F

    from cohortmetrics.operators.cohort import creation_cohort, lookback_orders

    cohort = creation_cohort(load_logs(spark, small_tables_dir), with_status=False)
    start, end = dt.date(2025, 6, 2), dt.date(2025, 6, 30)
    zero = lookback_orders(cohort, start, end, 0)
    plain = cohort.where(F.col("report_date").between(start, end)).select(*zero.columns)
    assert spark_rows(zero, zero.columns) == spark_rows(plain, zero.columns)
    assert lookback_orders(cohort, end, start, 30).count() == 0
    wide = lookback_orders(cohort, start, end, 30)
    assert wide.agg(F.min("report_date")).first()[0] >= start - dt.timedelta(days=30)
