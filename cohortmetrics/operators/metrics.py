"""Daily cohort measures per tenant and date.

All dates of a run are computed in one plan: cohort rows are grouped by
``(org_id, report_date)``; nothing loops over dates.  The measures follow the
report's counting rules on purpose:

* an order with two live demographics records counts twice everywhere;
* ``unique_cases_added`` counts rows whose case is first seen, not distinct cases;
* the authorized, NAR, pending and denial counts overlap;
* dollar values are computed per order, before the demographics fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import date_range, is_weekend
from cohortmetrics.functions.labels import label_in
from cohortmetrics.functions.measures import MONEY, count_where, safe_pct
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators.cohort import (
    cohort_value_rows,
    creation_cohort,
    mark_denials,
    outcome_class,
)
from cohortmetrics.operators.window import logs_for_dates
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs

KEYS = ["org_id", "report_date"]

SUMMARY_COLUMNS = [
    "org_id",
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
]
COUNT_COLUMNS = [
    "cases_added",
    "unique_cases_added",
    "authorized_count",
    "nar_count",
    "auth_pending_count",
    "denial_count",
]


def date_window(start: dt.date | None, end: dt.date | None, weekdays_only: bool) -> Column:
    """Predicate on ``report_date`` for a run's dates."""
    d = F.col("report_date")
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    if weekdays_only:
        cond = cond & ~is_weekend(d)
    return cond


def sorted_list(values: Column) -> Column:
    """Distinct non-NULL values sorted by code point and joined by ', '; NULL if none."""
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))


def value_measures(
    logs: ChangeLogs,
    rules: ReportRules = DEFAULT_RULES,
    start: dt.date | None = None,
    end: dt.date | None = None,
    weekdays_only: bool = False,
) -> DataFrame:
    """Denial value and total scan value per tenant and date with resolved orders."""
    rows = cohort_value_rows(logs, rules).where(date_window(start, end, weekdays_only))
    denial = F.when(F.col("row_type") == "denial", F.col("price"))
    return rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum(denial), F.lit(0)).cast(MONEY).alias("denial_value_usd"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("total_scans_value_usd"),
    )


def priced_cohort(
    logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Cohort rows with denial flags, outcome class, price and a primary-row flag.

    ``primary`` marks one row per order (the first demographics match), so
    order-level sums such as dollar values do not fan out.  The window is keyed
    like the joins before it and adds no shuffle.
    """
    rows = mark_denials(creation_cohort(logs, rules, first=first, last=last), logs, rules)
    first = Window.partitionBy("org_id", "order_id").orderBy(F.col("demo_id").asc_nulls_first())
    return (
        rows.withColumn("primary", F.row_number().over(first) == 1)
        .withColumn("row_type", outcome_class(rules))
        .withColumn("price", price_by_pattern("regimen_name", rules.price_rules))
    )


def report_measures(
    logs: ChangeLogs,
    rules: ReportRules = DEFAULT_RULES,
    start: dt.date | None = None,
    end: dt.date | None = None,
    weekdays_only: bool = False,
) -> DataFrame:
    """The nine cohort measures and both dollar values per tenant and date, in one pass.

    Cohort rows are built once.  They are first summed per case, date and
    patient (partial aggregation before the shuffle; rows without a case key
    form one group per tenant and date), the latest earlier date of each case
    gives the first-seen flag, and the groups are then summed per tenant and
    date.  Dollar values are summed over one
    primary row per order, so they do not fan out with demographics.
    """
    rows = priced_cohort(logs, rules, None if start is None else start - dt.timedelta(days=rules.lookback_days), end)
    status, primary = F.col("auth_status"), F.col("primary")
    resolved = primary & F.col("row_type").isNotNull()
    groups = rows.groupBy("org_id", "case_key", "report_date", "mrn").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(~F.col("unassigned")).alias("allotted"),
        F.bool_or("unassigned").alias("waiting"),
        count_where(label_in(status, rules.authorized)).alias("authorized"),
        count_where(label_in(status, rules.nar)).alias("nar"),
        count_where(label_in(status, rules.pending)).alias("pending"),
        count_where(F.col("is_denial")).alias("denials"),
        F.sum(F.when(resolved & (F.col("row_type") == "denial"), F.col("price"))).alias("denial_value"),
        F.sum(F.when(resolved, F.col("price"))).alias("total_value"),
    )
    earlier = Window.partitionBy("org_id", "case_key").orderBy(F.unix_date("report_date"))
    previous = F.max("report_date").over(earlier.rangeBetween(Window.unboundedPreceding, -1))
    first_seen = (
        F.col("case_key").isNull()
        | previous.isNull()
        | (F.datediff(F.col("report_date"), previous) > F.lit(rules.lookback_days))
    )
    flagged = groups.withColumn("first_seen", first_seen).where(date_window(start, end, weekdays_only))
    days = flagged.groupBy(*KEYS).agg(
        F.sum("rows").cast("bigint").alias("cases_added"),
        F.sum(F.when(F.col("first_seen"), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("unique_cases_added"),
        F.sum("allotted").cast("bigint").alias("allotted_cases"),
        F.collect_set(F.when(F.col("waiting"), F.col("mrn"))).alias("_mrns"),
        F.sum("authorized").cast("bigint").alias("authorized_count"),
        F.sum("nar").cast("bigint").alias("nar_count"),
        F.sum("pending").cast("bigint").alias("auth_pending_count"),
        F.sum("denials").cast("bigint").alias("denial_count"),
        F.coalesce(F.sum("denial_value"), F.lit(0)).cast(MONEY).alias("denial_value_usd"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(MONEY).alias("total_scans_value_usd"),
    )
    auth, denials = F.col("authorized_count"), F.col("denial_count")
    return days.select(
        *KEYS,
        "cases_added",
        "unique_cases_added",
        safe_pct(F.col("allotted_cases"), F.col("cases_added")).alias("allotted_cases_pct"),
        sorted_list(F.col("_mrns")).alias("non_allotted_mrns"),
        "authorized_count",
        "nar_count",
        "auth_pending_count",
        "denial_count",
        safe_pct(auth, auth + denials).alias("first_pass_approval_rate_pct"),
        "denial_value_usd",
        "total_scans_value_usd",
        "allotted_cases",
    )


def report_tenants(logs: ChangeLogs) -> DataFrame:
    """Every non-NULL tenant that appears in the order log."""
    return logs.orders.select("org_id").where(F.col("org_id").isNotNull()).distinct()


def tenant_spine(tenants: DataFrame, start: dt.date, end: dt.date, weekdays_only: bool = True) -> DataFrame:
    """One row per tenant and date; generated per tenant, not by a join."""
    spine = tenants.select("org_id", F.explode(date_range(start, end)).alias("report_date"))
    return spine.where(~is_weekend("report_date")) if weekdays_only else spine


def align_to_spine(measures: DataFrame, spine: DataFrame, zero_columns: list[str]) -> DataFrame:
    """Left join measures onto the spine so empty dates get a row with zero counts."""
    joined = spine.join(measures, KEYS, "left")
    for c in zero_columns:
        dtype = measures.schema[c].dataType
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(dtype)))
    return joined


def daily_summary(
    logs: ChangeLogs, start: dt.date, end: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Nine measures per tenant and weekday from start to end, empty dates included."""
    tenants = report_tenants(logs)
    logs = logs_for_dates(logs, start - dt.timedelta(days=rules.lookback_days), end)
    measures = report_measures(logs, rules, start, end, weekdays_only=True)
    spine = tenant_spine(tenants, start, end)
    return align_to_spine(measures, spine, COUNT_COLUMNS).select(*SUMMARY_COLUMNS)


def value_by_outcome(
    logs: ChangeLogs, start: dt.date, end: dt.date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Denial and total scan value per tenant and weekday, 0 when there is none."""
    tenants = report_tenants(logs)
    values = value_measures(logs_for_dates(logs, start, end), rules, start, end, weekdays_only=True)
    spine = tenant_spine(tenants, start, end)
    return align_to_spine(values, spine, ["denial_value_usd", "total_scans_value_usd"]).select(
        *KEYS, "denial_value_usd", "total_scans_value_usd"
    )
