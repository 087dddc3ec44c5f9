"""Publishable report rows and the three ways to produce them.

* :func:`daily_report_rows` — one date, by default the weekday before ``as_of``;
* :func:`rolling_rows` — every weekday of the last N days, so late status
  changes reach rows already published;
* :func:`backfill_rows` — every weekday of a date range.

They differ only in their date window; each is one Spark plan over all
tenants and dates, followed by a single upsert into the report table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import (
    is_weekend,
    month_label,
    prior_weekday_of,
    rolling_bounds,
)
from cohortmetrics.functions.measures import MONEY, safe_pct
from cohortmetrics.operators.cdc import VERSION_ORDER
from cohortmetrics.operators.changes import logs_behind
from cohortmetrics.operators.cohort import creation_cohort
from cohortmetrics.operators.window import logs_for_dates
from cohortmetrics.operators.metrics import (
    COUNT_COLUMNS,
    KEYS,
    SUMMARY_COLUMNS,
    align_to_spine,
    report_measures,
    report_tenants,
    tenant_spine,
)
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs

PUBLISHED_COLUMNS = [
    "org_id",
    "report_month",
    "report_date",
    "cases_added",
    "unique_cases_added",
    "allotted_cases_pct",
    "non_allotted_mrns",
    "authorized_count",
    "nar_count",
    "auth_pending_count",
    "denial_count",
    "first_pass_approval_rate_pct",
    "denial_value_usd",
    "total_scans_value_usd",
    "last_updated",
]


def run_instant() -> dt.datetime:
    """The instant stamped on every row a run writes."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def published_rows(
    logs: ChangeLogs,
    start: dt.date,
    end: dt.date,
    run_at: dt.datetime,
    rules: ReportRules = DEFAULT_RULES,
    weekdays_only: bool = True,
) -> DataFrame:
    """Report rows for the dates from start to end that would be written.

    The nine cohort measures and the two dollar values come from one pass
    over the cohort (see :func:`report_measures`); only dates with cases are
    kept (unless the rules say otherwise), NULL percentages become 0.0 and the
    patient list stays NULL when there are none.
    """
    tenants = report_tenants(logs)
    if start > end:
        return _empty_published(logs, run_at)
    logs = logs_for_dates(logs, start - dt.timedelta(days=rules.lookback_days), end)
    measures = report_measures(logs, rules, start, end, weekdays_only=weekdays_only)
    if rules.require_cases:
        rows = measures.where(F.col("cases_added") > 0)
    else:
        spine = tenant_spine(tenants, start, end, weekdays_only=weekdays_only)
        rows = align_to_spine(measures, spine, COUNT_COLUMNS)
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "org_id",
        month_label("report_date", rules.month_suffix).alias("report_month"),
        "report_date",
        "cases_added",
        "unique_cases_added",
        F.coalesce("allotted_cases_pct", F.lit(0.0)).alias("allotted_cases_pct"),
        "non_allotted_mrns",
        "authorized_count",
        "nar_count",
        "auth_pending_count",
        "denial_count",
        F.coalesce("first_pass_approval_rate_pct", F.lit(0.0)).alias("first_pass_approval_rate_pct"),
        F.coalesce("denial_value_usd", zero).alias("denial_value_usd"),
        F.coalesce("total_scans_value_usd", zero).alias("total_scans_value_usd"),
        F.lit(run_at).cast("timestamp").alias("last_updated"),
    )


def _empty_published(logs: ChangeLogs, run_at: dt.datetime) -> DataFrame:
    """No rows, with the published schema (a range whose start is after its end)."""
    day = dt.date(2000, 1, 3)
    return published_rows(logs, day, day, run_at).where(F.lit(False))


def report_date_for(as_of: dt.date, report_date: dt.date | None = None) -> dt.date:
    """An explicit date, or the latest weekday strictly before ``as_of``."""
    return report_date if report_date is not None else prior_weekday_of(as_of)


def daily_report_rows(
    logs: ChangeLogs,
    as_of: dt.date,
    run_at: dt.datetime,
    rules: ReportRules = DEFAULT_RULES,
    report_date: dt.date | None = None,
) -> DataFrame:
    """Rows for one date; an explicit weekend date publishes nothing when weekends are skipped."""
    day = report_date_for(as_of, report_date)
    return published_rows(logs, day, day, run_at, rules, weekdays_only=rules.skip_weekends)


def rows_of_dates(
    logs: ChangeLogs, dates: DataFrame, run_at: dt.datetime, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Rows for the given ``(org_id, report_date)`` only, computed from the orders that they rest on.

    ``dates`` is read several times, so it should be a stored or checkpointed table.
    """
    first, last = dates.agg(F.min("report_date"), F.max("report_date")).first()
    if first is None:
        return _empty_published(logs, run_at)
    rows = published_rows(logs_behind(logs, dates, rules), first, last, run_at, rules, weekdays_only=rules.skip_weekends)
    return rows.join(dates, KEYS, "left_semi").select(*PUBLISHED_COLUMNS)


def rolling_rows(
    logs: ChangeLogs, as_of: dt.date, run_at: dt.datetime, rules: ReportRules = DEFAULT_RULES, days: int | None = None
) -> DataFrame:
    """Rows for the weekdays among the last ``days`` calendar days, ``as_of`` included."""
    bounds = rolling_bounds(as_of, rules.rolling_days if days is None else days)
    if bounds is None:
        return published_rows(logs, as_of, as_of - dt.timedelta(days=1), run_at, rules)
    return published_rows(logs, bounds[0], bounds[1], run_at, rules)


def backfill_rows(
    logs: ChangeLogs,
    start: dt.date,
    run_at: dt.datetime,
    end: dt.date | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Rows for every weekday from start through end (default: start); none if start > end."""
    return published_rows(logs, start, start if end is None else end, run_at, rules)


def run_date_spine(
    logs: ChangeLogs,
    as_of: dt.date,
    backfill_start: dt.date,
    backfill_end: dt.date | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """The dates each run mode would compute, per tenant: ``(mode, org_id, report_date)``.

    ``daily`` is the weekday before ``as_of``; ``rolling`` the weekdays among
    the last ``rules.rolling_days`` calendar days ending at ``as_of``;
    ``backfill`` the weekdays from ``backfill_start`` through ``backfill_end``
    (default: the start).  Generated per tenant, not by a join.
    """
    tenants = report_tenants(logs)
    day = prior_weekday_of(as_of)
    spines = [("daily", day, day)]
    bounds = rolling_bounds(as_of, rules.rolling_days)
    if bounds is not None:
        spines.append(("rolling", bounds[0], bounds[1]))
    spines.append(("backfill", backfill_start, backfill_start if backfill_end is None else backfill_end))
    out = None
    for mode, lo, hi in spines:
        part = tenant_spine(tenants, lo, hi).select(F.lit(mode).alias("mode"), *KEYS)
        out = part if out is None else out.unionByName(part)
    return out


def publish_gate(
    logs: ChangeLogs, start: dt.date, end: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """For each tenant and calendar date: would a report row be written, and if not, why."""
    cohort = creation_cohort(logs_for_dates(logs, start, end), rules, with_status=False)
    counts = (
        cohort.where(F.col("report_date").between(F.lit(start), F.lit(end)))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("cases_added"))
    )
    spine = tenant_spine(report_tenants(logs), start, end, weekdays_only=False)
    rows = align_to_spine(counts, spine, ["cases_added"])
    reason = F.when(is_weekend("report_date") & F.lit(rules.skip_weekends), F.lit("weekend")).when(
        (F.col("cases_added") == 0) & F.lit(rules.require_cases), F.lit("no_cases")
    )
    return rows.select(
        *KEYS, F.col("cases_added").cast("bigint"), reason.isNull().alias("published"), reason.alias("reason")
    )


def logs_as_of(logs: ChangeLogs, instant: dt.datetime) -> ChangeLogs:
    """Each log cut to versions with a known source timestamp at or before ``instant``.

    The cut is a plain range on the raw column, so Parquet pushes it down.  It
    needs the older versions, which a compacted state no longer has.
    """
    if logs.newest_only:
        raise ValueError("a compacted state holds no earlier versions; read the full logs")
    ts = F.col(VERSION_ORDER[0])
    return logs.map(lambda _name, df: df.where(ts.isNotNull() & (ts <= F.lit(instant))))


def summary_as_of(
    logs: ChangeLogs,
    instant: dt.datetime,
    start: dt.date,
    end: dt.date,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """The daily summary as the logs stood at ``instant``, for the tenants of the full log."""
    cut = logs_for_dates(logs_as_of(logs, instant), start - dt.timedelta(days=rules.lookback_days), end)
    measures = report_measures(cut, rules, start, end, weekdays_only=True)
    spine = tenant_spine(report_tenants(logs), start, end)
    return align_to_spine(measures, spine, COUNT_COLUMNS).select(*SUMMARY_COLUMNS)


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Published daily rows rolled up per tenant and report month.

    Counts and dollars are summed; the first-pass rate is recomputed from the
    sums (0.0 when both are 0), never averaged from daily percentages.
    """
    sums = rows.groupBy("org_id", "report_month").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.sum("denial_value_usd").cast(MONEY).alias("denial_value_usd"),
        F.sum("total_scans_value_usd").cast(MONEY).alias("total_scans_value_usd"),
    )
    auth, den = F.col("authorized_count"), F.col("denial_count")
    return sums.select(
        "org_id",
        "report_month",
        "days",
        *COUNT_COLUMNS,
        F.coalesce(safe_pct(auth, auth + den), F.lit(0.0)).alias("first_pass_approval_rate_pct"),
        "denial_value_usd",
        "total_scans_value_usd",
    )
