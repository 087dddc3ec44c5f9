"""Cohort building blocks: current views of the four logs and the cohort rows.

A *cohort row* is a live order with a creation instant, once per live
demographics record of the same tenant and order (or once with no record).
Its ``report_date`` is the creation date in the report time zone.  Everything
here is keyed by ``(org_id, order_id)`` or ``(org_id, id)``, never by order id
alone, so tenants never mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import local_date
from cohortmetrics.functions.labels import label_in, normalize_label, normalize_label_keep_null
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators.cdc import current_state
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources.change_logs import ChangeLogs

ORDER_KEYS = ["org_id", "order_id"]


# ---------------------------------------------------------------- current views


def current_orders(logs: ChangeLogs) -> DataFrame:
    """Live orders with the newest version's payload unchanged."""
    return current_state(logs.orders, "order_id", newest_only=logs.newest_only).select(
        "org_id", "order_id", "patient_id", "regimen_name", "date_of_service", "assigned_to_name", "created_at"
    )


def current_status(logs: ChangeLogs, keep_change_columns: bool = False) -> DataFrame:
    """Live status per order with the raw and the normalized label."""
    live = current_state(logs.statuses, "order_id", keep_change_columns, logs.newest_only)
    extra = ["source_timestamp", "change_sequence_number", "uuid", "change_type"] if keep_change_columns else []
    return live.select(
        "org_id",
        "order_id",
        "master_auth_status",
        normalize_label("master_auth_status").alias("auth_status"),
        *extra,
    )


def current_demographics(logs: ChangeLogs) -> DataFrame:
    """Live demographics records, deduplicated by record id, not by order."""
    return current_state(logs.demographics, "id", newest_only=logs.newest_only).select("org_id", "id", "order_id", "patient_id")


def current_comments(
    logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES, keep_change_columns: bool = False
) -> DataFrame:
    """Live comments with a flag for denial comments (a NULL type never matches)."""
    live = current_state(logs.comments, "id", keep_change_columns, logs.newest_only)
    extra = ["source_timestamp", "change_sequence_number", "uuid", "change_type"] if keep_change_columns else []
    kind = normalize_label_keep_null("comment_type")
    flag = F.coalesce(label_in(kind, rules.denial_comment_types), F.lit(False))
    return live.select("org_id", "id", "order_id", "comment_type", "comment_text", flag.alias("is_denial_comment"), *extra)


# ---------------------------------------------------------------- order-level joins


def attach_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left join of the normalized current status; '' when the order has none."""
    s = statuses.select("org_id", "order_id", F.col("auth_status").alias("_status"), F.lit(True).alias("_has"))
    joined = orders.join(s, ORDER_KEYS, "left")
    return joined.withColumn("auth_status", F.coalesce("_status", F.lit(""))).withColumn(
        "has_status", F.coalesce("_has", F.lit(False))
    ).drop("_status", "_has")


def order_status(logs: ChangeLogs) -> DataFrame:
    """Every live order with its normalized status and whether it has one."""
    return attach_status(current_orders(logs).select(*ORDER_KEYS), current_status(logs))


def denial_commented_orders(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders with at least one live denial comment, and how many.

    Comments are reduced to one row per order before the join (partial
    aggregation), so an order with many comments costs one joined row.
    """
    counts = (
        current_comments(logs, rules)
        .where("is_denial_comment")
        .groupBy(*ORDER_KEYS)
        .agg(F.count(F.lit(1)).alias("denial_comments"))
    )
    orders = current_orders(logs).select(
        *ORDER_KEYS, local_date("created_at", rules.time_zone).alias("report_date")
    )
    return orders.join(counts, ORDER_KEYS, "inner").select(*ORDER_KEYS, "report_date", "denial_comments")


def _denial_marks(logs: ChangeLogs, rules: ReportRules) -> DataFrame:
    """One row per order with a live denial comment: (org_id, order_id, has_denial_comment)."""
    return (
        current_comments(logs, rules)
        .where("is_denial_comment")
        .select(*ORDER_KEYS)
        .distinct()
        .withColumn("has_denial_comment", F.lit(True))
    )


def mark_denials(rows: DataFrame, logs: ChangeLogs, rules: ReportRules) -> DataFrame:
    """Add ``has_denial_comment`` and ``is_denial`` to rows holding ``auth_status``."""
    marked = rows.join(_denial_marks(logs, rules), ORDER_KEYS, "left")
    has = F.coalesce(F.col("has_denial_comment"), F.lit(False))
    return marked.withColumn("has_denial_comment", has).withColumn(
        "is_denial", label_in("auth_status", rules.denied) | has
    )


def denial_flags(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every live order, flagged as a denial by status or by denial comment."""
    return mark_denials(order_status(logs), logs, rules).select(
        *ORDER_KEYS, "auth_status", "has_denial_comment", "is_denial"
    )


def outcome_class(rules: ReportRules) -> Column:
    """First match of authorized, no authorization required, denial; else NULL."""
    status = F.col("auth_status")
    return (
        F.when(label_in(status, rules.authorized), F.lit("auth"))
        .when(label_in(status, rules.nar), F.lit("nar"))
        .when(label_in(status, rules.denied) | F.col("has_denial_comment"), F.lit("denial"))
    )


def outcome_classes(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One outcome class per live order with a creation instant."""
    orders = current_orders(logs).where(F.col("created_at").isNotNull())
    rows = orders.select(
        *ORDER_KEYS, "regimen_name", local_date("created_at", rules.time_zone).alias("report_date")
    )
    marked = mark_denials(attach_status(rows, current_status(logs)), logs, rules)
    return marked.withColumn("row_type", outcome_class(rules))


def cohort_value_rows(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Resolved orders with outcome class, regimen and price; no demographics fan-out."""
    resolved = outcome_classes(logs, rules).where(F.col("row_type").isNotNull())
    return resolved.select(
        *ORDER_KEYS,
        "report_date",
        "row_type",
        "regimen_name",
        price_by_pattern("regimen_name", rules.price_rules).alias("price"),
    )


# ---------------------------------------------------------------- cohort rows


def case_key(regimen: Column, mrn: Column, service_date: Column) -> Column:
    """``regimen|mrn|YYYY-MM-DD``; NULL regimen or date become '', a NULL mrn nulls the key."""
    return F.concat(
        F.coalesce(regimen, F.lit("")),
        F.lit("|"),
        mrn,
        F.lit("|"),
        F.coalesce(service_date.cast("string"), F.lit("")),
    )


def creation_cohort(
    logs: ChangeLogs,
    rules: ReportRules = DEFAULT_RULES,
    with_status: bool = True,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Cohort rows: live orders with a creation instant, once per live demographics record.

    ``first`` and ``last`` limit the creation dates.  Orders of other dates are
    left out once their newest version is known, before anything is joined.
    """
    orders = current_orders(logs).where(F.col("created_at").isNotNull())
    created_on = local_date("created_at", rules.time_zone)
    if first is not None:
        orders = orders.where(created_on >= F.lit(first))
    if last is not None:
        orders = orders.where(created_on <= F.lit(last))
    demo = current_demographics(logs).select(
        *ORDER_KEYS, F.col("id").alias("demo_id"), F.col("patient_id").alias("demo_patient_id")
    )
    rows = orders.join(demo, ORDER_KEYS, "left")
    if with_status:
        rows = attach_status(rows, current_status(logs))
    mrn = F.coalesce(F.col("demo_patient_id"), F.col("patient_id"))
    cols = [
        *ORDER_KEYS,
        "demo_id",
        local_date("created_at", rules.time_zone).alias("report_date"),
        mrn.alias("mrn"),
        "regimen_name",
        "date_of_service",
    ]
    if with_status:
        cols.append("auth_status")
    cols += [
        case_key(F.col("regimen_name"), mrn, F.col("date_of_service")).alias("case_key"),
        label_in(normalize_label("assigned_to_name"), rules.unassigned).alias("unassigned"),
        "assigned_to_name",
    ]
    return rows.select(*cols)


def case_first_seen(cohort: DataFrame, days: int) -> DataFrame:
    """First-seen flag per distinct ``(org_id, case_key, report_date)``, with its row count.

    A case is first seen on date D unless the same tenant had it on one of
    the ``days`` calendar days before D.  Rows are first reduced to distinct
    key-dates (partial aggregation), so a hot case costs at most one row per
    date in the window, and the lag is then taken over those few rows.
    """
    per_day = (
        cohort.where(F.col("case_key").isNotNull())
        .groupBy("org_id", "case_key", "report_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("org_id", "case_key").orderBy("report_date")
    previous = F.lag("report_date").over(w)
    first = previous.isNull() | (F.datediff(F.col("report_date"), previous) > F.lit(days))
    return per_day.withColumn("first_seen", first)


def first_seen_flags(cohort: DataFrame, days: int) -> DataFrame:
    """Every cohort row with ``first_seen``; a NULL case key is always first seen.

    The flags join back on ``(org_id, case_key, report_date)``.  Rows with a
    NULL key are spread by order id instead of sharing one join partition.
    The cohort feeds both the flags and the join, so it is checkpointed once
    to the shared checkpoint folder rather than rebuilt from the logs twice.
    """
    checkpoint_root(cohort.sparkSession)
    cohort = cohort.checkpoint()
    flags = case_first_seen(cohort, days).select(
        "org_id",
        F.col("case_key").alias("_key"),
        F.col("report_date").alias("_date"),
        F.lit(False).alias("_null_key"),
        F.col("first_seen").alias("_first"),
    )
    keyed = cohort.withColumn("_null_key", F.col("case_key").isNull()).withColumn(
        "_key", F.coalesce(F.col("case_key"), F.concat_ws("|", "order_id", "demo_id"))
    ).withColumn("_date", F.col("report_date"))
    joined = keyed.join(flags, ["org_id", "_key", "_date", "_null_key"], "left")
    return joined.withColumn("first_seen", F.coalesce(F.col("_first"), F.lit(True))).drop(
        "_key", "_date", "_null_key", "_first"
    )


def lookback_orders(cohort: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """Cohort rows created from ``days`` before ``start`` through ``end``, both inclusive."""
    lo = start - dt.timedelta(days=days)
    in_window = F.col("report_date").between(F.lit(lo), F.lit(end)) & F.lit(start <= end)
    return cohort.where(in_window).select(
        "org_id", "order_id", "demo_id", "report_date", "case_key"
    )
