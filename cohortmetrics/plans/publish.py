"""Runs that bring a report table up to date for one day, a rolling window, a range or after changes.

Each computes the rows of its dates and replaces them in the table; all other
dates stay, whichever run wrote them.  A table that does not exist yet is
created.  ``logs`` may be the full change logs or a compacted state, which costs
one row per order instead of the whole history.  ``run`` is kept with the rows that
a run writes, as their ``origin``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.operators.changes import affected_dates
from cohortmetrics.plans import report
from cohortmetrics.plans.upsert import new_or_changed, upsert_report
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.session import checkpoint_root, shared_work_dir
from cohortmetrics.sources.change_logs import ChangeLogs


def _update(rows: DataFrame, table: str, run: str) -> None:
    spark = rows.sparkSession
    upsert_report(spark, table, rows.withColumn("origin", F.lit(run)), shared_work_dir(spark, "report-rows"))


def update_day(
    logs: ChangeLogs,
    table: str,
    as_of: dt.date,
    report_date: dt.date | None = None,
    tenants: list[str] | None = None,
    rules: ReportRules = DEFAULT_RULES,
    run: str = "fresh",
) -> None:
    """Publish ``report_date``, by default the weekday before ``as_of``."""
    _update(report.daily_report_rows(logs.of_tenants(tenants), as_of, report.run_instant(), rules, report_date), table, run)


def update_rolling(
    logs: ChangeLogs,
    table: str,
    as_of: dt.date,
    days: int | None = None,
    tenants: list[str] | None = None,
    rules: ReportRules = DEFAULT_RULES,
    run: str = "fresh",
) -> None:
    """Publish the weekdays of the last ``days`` days again, so that late status changes reach them."""
    _update(report.rolling_rows(logs.of_tenants(tenants), as_of, report.run_instant(), rules, days), table, run)


def update_range(
    logs: ChangeLogs,
    table: str,
    start: dt.date,
    end: dt.date | None = None,
    tenants: list[str] | None = None,
    rules: ReportRules = DEFAULT_RULES,
    run: str = "fresh",
) -> None:
    """Publish the weekdays from ``start`` through ``end`` (default: only ``start``)."""
    _update(report.backfill_rows(logs.of_tenants(tenants), start, report.run_instant(), end, rules), table, run)


def update_changed(
    logs: ChangeLogs,
    changes: ChangeLogs,
    table: str,
    run_at: dt.datetime | None = None,
    rules: ReportRules = DEFAULT_RULES,
    run: str = "fresh",
) -> None:
    """Publish again what ``changes`` can alter, on any date, and write only rows that are new or differ.

    ``logs`` are the full logs, with the changes in them.  Only the tenants and
    dates that the changes can reach are computed, and only months with a new
    or different row are written.  A date that lost its cases keeps its row.
    Running the same changes again writes nothing.
    """
    spark = logs.orders.sparkSession
    checkpoint_root(spark)
    dates = affected_dates(logs, changes, rules).checkpoint()
    rows = report.rows_of_dates(logs, dates, run_at or report.run_instant(), rules)
    _update(new_or_changed(spark, table, rows), table, run)
