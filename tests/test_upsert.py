"""Report table upserts: replacement by date, carried rows, untouched months, idempotence."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from cohortmetrics.plans import publish
from cohortmetrics.plans.upsert import read_report_table, seed_report_table, upsert_report
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources.change_logs import load_logs
from cohortmetrics.sources.report_store import read_stored_report

RUN_AT = dt.datetime(2024, 1, 12, 5, tzinfo=dt.timezone.utc)


def fresh_rows(spark, days):
    rows = [
        ("org_a", f"{d:%Y-%m}_summary", d, 5, 4, 80.0, None, 1, 1, 1, 1, 50.0, Decimal(0), Decimal(300), RUN_AT)
        for d in days
    ]
    schema = (
        "org_id string, report_month string, report_date date, cases_added long, unique_cases_added long, "
        "allotted_cases_pct double, non_allotted_mrns string, authorized_count long, nar_count long, "
        "auth_pending_count long, denial_count long, first_pass_approval_rate_pct double, "
        "denial_value_usd decimal(18,2), total_scans_value_usd decimal(18,2), last_updated timestamp"
    )
    return spark.createDataFrame(rows, schema)


def stored_rows(spark, tmp):
    # Made-up stored sheet rows: a month-first text date, an ISO date, a junk cell,
    # and a row in another month.
    cells = [
        ("org_a", "2024-01_summary", 2, None, "1/8/2024", 3),
        ("org_a", "2024-01_summary", 3, None, "2024-01-10", 4),
        ("org_a", "2024-01_summary", 4, None, "total", 7),
        ("org_a", "2023-12_summary", 2, 45268.0, None, 9),
    ]
    df = spark.createDataFrame(
        cells, "org_id string, sheet_tab string, row_number long, report_date_number double, report_date_text string, cases_added long"
    )
    for c in ["unique_cases_added", "authorized_count", "nar_count", "auth_pending_count", "denial_count"]:
        df = df.withColumn(c, F.lit(0).cast("long"))
    for c in ["allotted_cases_pct", "first_pass_approval_rate_pct", "denial_value_usd", "total_scans_value_usd"]:
        df = df.withColumn(c, F.lit(0.0))
    df = df.withColumn("non_allotted_mrns", F.lit("")).withColumn("last_updated", F.lit("2024-01-09T05:00:00.000Z"))
    path = f"{tmp}/report_rows.parquet"
    df.write.parquet(path)
    return read_stored_report(spark, path)


def test_upsert_replaces_and_appends(spark):
    tmp = f"{checkpoint_root(spark)}/upsert-{uuid.uuid4().hex[:8]}"
    table = f"{tmp}/table"
    seed_report_table(stored_rows(spark, tmp), table)
    updates = fresh_rows(spark, [dt.date(2024, 1, 8), dt.date(2024, 1, 9)])
    upsert_report(spark, table, updates, f"{tmp}/s1")
    rows = read_report_table(spark, table).collect()
    jan = sorted((r.report_date, r.origin, r.cases_added) for r in rows if r.report_month == "2024-01_summary" and r.report_date)
    assert jan == [
        (dt.date(2024, 1, 8), "fresh", 5),
        (dt.date(2024, 1, 9), "fresh", 5),
        (dt.date(2024, 1, 10), "stored", 4),
    ]
    assert [r.cases_added for r in rows if r.report_date is None] == [7]
    dec = [r for r in rows if r.report_month == "2023-12_summary"]
    assert len(dec) == 1 and dec[0].origin == "stored" and dec[0].report_date == dt.date(2023, 12, 8)
    assert dec[0].last_updated == dt.datetime(2024, 1, 9, 5)

    upsert_report(spark, table, updates, f"{tmp}/s2")
    again = read_report_table(spark, table).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


def test_export_round_trip(spark):
    from cohortmetrics.plans.export import export_report, read_exported_report

    tmp = f"{checkpoint_root(spark)}/export-{uuid.uuid4().hex[:8]}"
    rows = fresh_rows(spark, [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 2, 1)])
    export_report(rows, f"{tmp}/sheets")
    back = read_exported_report(spark, f"{tmp}/sheets")
    cols = rows.columns
    want = sorted(tuple(r[c] for c in cols) for r in rows.collect())
    got = sorted(tuple(r[c] for c in cols) for r in back.select(*cols).collect())
    assert got == want
    months = {r.report_month for r in read_report_months(spark, rows, tmp)}
    assert months == {"2024-01_summary"}


def read_report_months(spark, rows, tmp):
    from cohortmetrics.plans.upsert import read_report_table, write_report_table

    write_report_table(rows.withColumn("origin", F.lit("fresh")).withColumn("row_number", F.lit(None)), f"{tmp}/t")
    return read_report_table(spark, f"{tmp}/t", months=["2024-01_summary"]).collect()


def test_backfill_rerun_changes_only_last_updated(spark, small_tables_dir):
    from cohortmetrics.plans.report import backfill_rows, run_instant
    from cohortmetrics.sources import load_logs

    tmp = f"{checkpoint_root(spark)}/rerun-{uuid.uuid4().hex[:8]}"
    table = f"{tmp}/table"
    seed_report_table(read_stored_report(spark, f"{small_tables_dir}/report_rows.parquet"), table)
    logs = load_logs(spark, small_tables_dir)

    def snapshot():
        rows = read_report_table(spark, table).drop("last_updated").collect()
        return sorted(map(tuple, rows), key=str)

    upsert_report(spark, table, backfill_rows(logs, dt.date(2025, 3, 3), run_instant(), dt.date(2025, 4, 30)), f"{tmp}/s1")
    first = snapshot()
    upsert_report(spark, table, backfill_rows(logs, dt.date(2025, 3, 3), run_instant(), dt.date(2025, 4, 30)), f"{tmp}/s2")
    assert snapshot() == first
    months = {r.report_month for r in read_report_table(spark, table).where("origin = 'fresh'").collect()}
    assert months == {"2025-03_summary", "2025-04_summary"}


def test_runs_on_different_dates_share_one_table(spark, small_tables_dir):
    table = f"{checkpoint_root(spark)}/shared-{uuid.uuid4().hex[:8]}"
    logs = load_logs(spark, small_tables_dir)
    tenant = logs.orders.where("org_id is not null").agg({"org_id": "min"}).first()[0]
    publish.update_day(logs, table, dt.date(2025, 6, 11))
    publish.update_range(logs, table, dt.date(2025, 4, 7), dt.date(2025, 4, 8), tenants=[tenant])
    publish.update_rolling(logs, table, dt.date(2025, 6, 13), days=2)
    rows = read_report_table(spark, table).select("org_id", "report_date").collect()
    days = {r.report_date for r in rows}
    assert dt.date(2025, 6, 10) in days and days & {dt.date(2025, 4, 7), dt.date(2025, 4, 8)}
    assert {r.org_id for r in rows if r.report_date.month == 4} == {tenant}
    assert len(rows) == len(set(rows))
