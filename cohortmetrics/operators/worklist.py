"""How the staff's work proceeds: orders still open, and how long decisions take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import local_date, month_label
from cohortmetrics.functions.labels import label_in, normalize_label
from cohortmetrics.operators.cdc import is_tombstone
from cohortmetrics.operators.cohort import (
    ORDER_KEYS,
    attach_status,
    current_comments,
    current_orders,
    current_status,
    outcome_class,
)
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs

HOUR = 3_600_000_000


# ---------------------------------------------------------------- open orders


def order_progress(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders with a creation instant: outcome class, service date, comments and last activity."""
    orders = current_orders(logs).where(F.col("created_at").isNotNull()).select(
        *ORDER_KEYS, "date_of_service", label_in(normalize_label("assigned_to_name"), rules.unassigned).alias("unassigned"))
    status = current_status(logs, keep_change_columns=True).select(
        *ORDER_KEYS, F.col("auth_status").alias("_status"), F.col("source_timestamp").alias("_status_at"))
    comments = current_comments(logs, rules, keep_change_columns=True).groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("_comments"),
        F.max("source_timestamp").alias("_commented_at"),
        F.bool_or("is_denial_comment").alias("_denied"),
    )
    rows = (
        orders.join(status, ORDER_KEYS, "left")
        .join(comments, ORDER_KEYS, "left")
        .withColumn("auth_status", F.coalesce("_status", F.lit("")))
        .withColumn("has_denial_comment", F.coalesce("_denied", F.lit(False)))
    )
    return rows.select(
        *ORDER_KEYS, "date_of_service", "auth_status", outcome_class(rules).alias("row_type"), "unassigned",
        F.coalesce("_comments", F.lit(0)).cast("bigint").alias("comments"),
        F.greatest("_status_at", "_commented_at").alias("last_activity"),
        (F.col("_status").isNull() & F.col("_comments").isNull()).alias("unworked"),
    )


def _is_open() -> Column:
    return F.col("row_type").isNull() & (F.col("auth_status") != "cancelled")


def open_order_alerts(progress: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders without an outcome that nobody cancelled, with the days left until their service date."""
    return progress.where(_is_open()).select(
        *ORDER_KEYS, "date_of_service", F.datediff("date_of_service", F.lit(as_of)).alias("days_to_service"),
        "auth_status", "unassigned", "comments", "last_activity", "unworked",
    )


def service_date_coverage(progress: DataFrame) -> DataFrame:
    """Per tenant and service date: all orders, those that may go ahead and those still open."""
    return progress.groupBy("org_id", "date_of_service").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("row_type").isin("auth", "nar")).alias("cleared"),
        F.count_if(_is_open()).alias("open"),
    )


# ---------------------------------------------------------------- turnaround


def order_turnaround(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders by assignee and month: whether they are decided, and microseconds to the first decision."""
    deciding = rules.authorized + rules.nar + rules.denied
    first = (
        logs.statuses.where(F.col("org_id").isNotNull() & ~is_tombstone())
        .where(label_in(normalize_label("master_auth_status"), deciding))
        .groupBy(*ORDER_KEYS)
        .agg(F.min("source_timestamp").alias("first_decision"))
    )
    orders = current_orders(logs).where(F.col("created_at").isNotNull())
    name = normalize_label("assigned_to_name")
    rows = attach_status(orders, current_status(logs)).join(first, ORDER_KEYS, "left")
    decided = label_in("auth_status", deciding)
    return rows.select(
        "org_id",
        month_label(local_date("created_at", rules.time_zone), rules.month_suffix).alias("report_month"),
        F.when(name == "", F.lit("unassigned")).otherwise(name).alias("assignee"),
        decided.alias("is_decided"),
        F.when(decided, F.unix_micros("first_decision") - F.unix_micros("created_at")).alias("took"),
    )


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """``(*keys, median, p90)`` of a whole-number column, without sorting any group in one task.

    Values are counted in bins of ``width``.  The counts tell which bins hold the
    wanted ranks, and only the rows of those bins are sorted, each bin on its own.
    """
    binned = rows.where(F.col(value).isNotNull()).select(*keys, value, F.floor(F.col(value) / width).alias("_bin"))
    counts = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_total", F.sum("_n").over(group)).withColumn("_before", F.sum("_n").over(upto) - F.col("_n"))
    wanted = {"low": "(_total + 1) div 2", "high": "_total div 2 + 1", "most": "(9 * _total + 9) div 10"}
    placed = placed.withColumns({f"_{name}": F.expr(rank) - F.col("_before") for name, rank in wanted.items()})
    holds = F.exists(F.array(*(F.col(f"_{name}") for name in wanted)), lambda rank: rank.between(1, F.col("_n")))
    inside = binned.join(placed.where(holds), [*keys, "_bin"])
    ranked = inside.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(value)))
    at = {name: F.max(F.when(F.col("_rank") == F.col(f"_{name}"), F.col(value))) for name in wanted}
    return ranked.groupBy(*keys).agg(((at["low"] + at["high"]) / 2).alias("median"), at["most"].alias("p90"))


def assignee_turnaround(orders: DataFrame) -> DataFrame:
    """Orders, decided orders and hours to the first decision per tenant, month and assignee."""
    keys = ["org_id", "report_month", "assignee"]
    counts = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_decided").alias("decided"))
    times = exact_quantiles(orders, keys, "took", HOUR)
    return counts.join(times, keys, "left").select(
        *keys, "orders", "decided", (F.col("median") / HOUR).alias("median_hours"), (F.col("p90") / HOUR).alias("p90_hours"))
