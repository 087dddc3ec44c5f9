"""Operational views over the logs and the cohort: data quality, skew, drill-downs.

These explain the report's numbers (which rows count twice, which denials
come from comments, which statuses arrive too late) and watch the
replication feed (volume per day, orphans, replays, hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import is_weekend, local_date, month_label
from cohortmetrics.functions.labels import label_in, normalize_label
from cohortmetrics.functions.measures import MONEY, count_where
from cohortmetrics.operators.cdc import CHANGE_COLUMNS, TENANT, current_state, is_tombstone
from cohortmetrics.operators.cohort import (
    ORDER_KEYS,
    current_demographics,
    current_orders,
    current_status,
    mark_denials,
)
from cohortmetrics.operators.metrics import KEYS, sorted_list
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import LOG_SPECS, ChangeLogs


def orders_by_local_date(orders: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders per tenant and local creation date, weekends marked; no fan-out."""
    dated = orders.where(F.col("created_at").isNotNull()).select(
        "org_id", local_date("created_at", rules.time_zone).alias("report_date")
    )
    counts = dated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("orders"))
    return counts.select(*KEYS, "orders", is_weekend("report_date").alias("is_weekend"))


def outcome_overlap_by_date(cohort: DataFrame, logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Cohort rows counted both as authorized/NAR/pending and as a denial."""
    rows = mark_denials(cohort, logs, rules)
    status, den = F.col("auth_status"), F.col("is_denial")
    return rows.groupBy(*KEYS).agg(
        count_where(label_in(status, rules.authorized) & den).alias("authorized_and_denial"),
        count_where(label_in(status, rules.nar) & den).alias("nar_and_denial"),
        count_where(label_in(status, rules.pending) & den).alias("pending_and_denial"),
    )


def non_allotted_orders(cohort: DataFrame) -> DataFrame:
    """Every unassigned cohort row with its order, patient and raw assignee."""
    return cohort.where("unassigned").select(
        "org_id", "report_date", "order_id", "demo_id", "mrn", "auth_status", "assigned_to_name"
    )


def non_allotted_patients(cohort: DataFrame) -> DataFrame:
    """Distinct patients of unassigned rows per tenant and date, sorted and joined."""
    agg = cohort.where("unassigned").groupBy(*KEYS).agg(F.collect_set("mrn").alias("_mrns"))
    return agg.select(*KEYS, sorted_list(F.col("_mrns")).alias("non_allotted_mrns"), F.size("_mrns").cast("bigint").alias("patients"))


def repeat_case_summary(flagged: DataFrame) -> DataFrame:
    """How often each case recurs per tenant, from its first to its last creation date."""
    return (
        flagged.where(F.col("case_key").isNotNull())
        .groupBy("org_id", "case_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("orders"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count_where(~F.col("first_seen")).alias("repeat_rows"),
        )
    )


def demographics_fanout_orders(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders with two or more live demographics records."""
    multi = (
        current_demographics(logs)
        .groupBy(*ORDER_KEYS)
        .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("patient_id")).alias("patient_ids"))
        .where(F.col("records") >= 2)
    )
    orders = current_orders(logs).select(*ORDER_KEYS, local_date("created_at", rules.time_zone).alias("report_date"))
    return orders.join(multi, ORDER_KEYS, "inner").select(*ORDER_KEYS, "report_date", "records", "patient_ids")


def orders_across_tenants(logs: ChangeLogs) -> DataFrame:
    """Order ids live in two or more tenants, with the sorted tenant list."""
    return (
        current_orders(logs)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("tenant_count"), F.array_sort(F.collect_set("org_id")).alias("org_ids"))
        .where(F.col("tenant_count") >= 2)
    )


def orphan_change_records(logs: ChangeLogs) -> DataFrame:
    """Live status, demographics and comment records with no live order of their tenant.

    The three logs' live records are tagged and unioned first, so the live
    orders are built and joined once.
    """
    live_orders = current_orders(logs).select(*ORDER_KEYS).withColumn("_order_live", F.lit(True))
    children = (
        current_state(logs.statuses, "order_id").select(F.lit("status_log").alias("log"), *ORDER_KEYS)
        .unionByName(current_state(logs.demographics, "id").select(F.lit("demographics_log").alias("log"), *ORDER_KEYS))
        .unionByName(current_state(logs.comments, "id").select(F.lit("comment_log").alias("log"), *ORDER_KEYS))
    )
    marked = children.join(live_orders, ORDER_KEYS, "left")
    counts = marked.groupBy("log", "org_id").agg(
        count_where(F.col("_order_live").isNull()).alias("orphan_count"),
        F.count(F.lit(1)).alias("live_count"),
    )
    return counts.where(F.col("orphan_count") > 0)


def change_volume_by_day(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Change records and distinct keys per log, tenant, local day and raw change type."""
    parts = []
    for name, df in logs.by_name().items():
        key = LOG_SPECS[name].key
        parts.append(
            df.select(
                F.lit(name).alias("log"),
                "org_id",
                local_date("source_timestamp", rules.time_zone).alias("day"),
                "change_type",
                F.col(key).alias("_key"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("log", "org_id", "day", "change_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_key").alias("keys")
    )


def status_label_sets(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every raw status label: its normalized form, label set, versions and live orders."""
    versions = logs.statuses.groupBy("master_auth_status").agg(F.count(F.lit(1)).alias("versions"))
    live = current_status(logs).groupBy("master_auth_status").agg(F.count(F.lit(1)).alias("live_orders"))
    joined = versions.join(live, versions["master_auth_status"].eqNullSafe(live["master_auth_status"]), "left")
    norm = normalize_label(versions["master_auth_status"])
    label_set = (
        F.when(label_in(norm, rules.authorized), F.lit("authorized"))
        .when(label_in(norm, rules.nar), F.lit("nar"))
        .when(label_in(norm, rules.pending), F.lit("pending"))
        .when(label_in(norm, rules.denied), F.lit("denied"))
    )
    return joined.select(
        versions["master_auth_status"],
        norm.alias("normalized"),
        label_set.alias("label_set"),
        "versions",
        F.coalesce(F.col("live_orders"), F.lit(0)).cast("bigint").alias("live_orders"),
    )


def top_status_churn_orders(logs: ChangeLogs, n: int = 20) -> DataFrame:
    """The ``n`` orders with the most status change records (a top-k report)."""
    per_order = (
        logs.statuses.where(F.col(TENANT).isNotNull())
        .groupBy(*ORDER_KEYS)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(normalize_label("master_auth_status")).alias("distinct_statuses"),
        )
    )
    top = per_order.orderBy(F.desc("versions"), F.asc("org_id"), F.asc("order_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("versions"), F.asc("org_id"), F.asc("order_id")))
    return top.select(rank.cast("int").alias("rank"), *ORDER_KEYS, "versions", "distinct_statuses")


def late_status_changes(logs: ChangeLogs, window_days: int = 30, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders whose current status arrived after the last rolling run covering their date."""
    orders = current_orders(logs).where(F.col("created_at").isNotNull()).select(
        *ORDER_KEYS, local_date("created_at", rules.time_zone).alias("report_date")
    )
    status = current_status(logs, keep_change_columns=True).select(
        *ORDER_KEYS, local_date("source_timestamp", rules.time_zone).alias("_status_day"), F.lit(True).alias("_has")
    )
    rows = orders.join(status, ORDER_KEYS, "left")
    late = F.col("_status_day") > F.date_add(F.col("report_date"), window_days - 1)
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("_has").isNotNull()).alias("with_status"),
        count_where(F.coalesce(late, F.lit(False))).alias("late"),
    )


def denial_reasons(flags_with_dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each denial explained by status, by comment, or both."""
    by_status = label_in(F.col("auth_status"), rules.denied)
    reason = (
        F.when(by_status & ~F.col("has_denial_comment"), F.lit("status"))
        .when(~by_status & F.col("has_denial_comment"), F.lit("comment"))
        .otherwise(F.lit("both"))
    )
    return flags_with_dates.where("is_denial").select(
        *ORDER_KEYS, "report_date", "auth_status", reason.alias("reason")
    )


def value_by_regimen(value_rows: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders and dollar value per tenant, month, raw regimen name and outcome class."""
    rows = value_rows.withColumn("report_month", month_label("report_date", rules.month_suffix))
    return rows.groupBy("org_id", "report_month", "regimen_name", "row_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast(MONEY).alias("value_usd")
    )


def approx_unique_patients_by_month(cohort: DataFrame, rules: ReportRules = DEFAULT_RULES, lg_k: int = 14) -> DataFrame:
    """Cohort rows and an estimate of distinct patients per tenant and month.

    Uses a mergeable HLL sketch (``hll_sketch_agg``), so the estimate can be
    built per partition and combined without a distinct shuffle.  Small sets
    are counted exactly in the sketch's list mode; the estimate is rounded to
    a whole count.  With ``lg_k = 14`` the relative standard error is about
    0.8 %.
    """
    rows = cohort.withColumn("report_month", month_label("report_date", rules.month_suffix))
    agg = rows.groupBy("org_id", "report_month").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.col("mrn"), lg_k).alias("_sketch"),
        # The sketch skips empty strings; an empty id is one more patient.
        F.coalesce(F.max((F.col("mrn") == "").cast("int")), F.lit(0)).alias("_empty"),
    )
    return agg.select(
        "org_id",
        "report_month",
        "rows",
        (F.round(F.hll_sketch_estimate("_sketch").cast("double"), 0) + F.col("_empty")).alias("patients_estimate"),
    )


CHECKS = (
    "rows",
    "null_org_id",
    "null_source_timestamp",
    "null_sequence_number",
    "null_change_type",
    "deletes",
    "unknown_change_type",
    "replayed_rows",
    "live_keys",
)


def _stack(name: str, wide: DataFrame, checks: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("row_count")) for c in checks]
    return wide.select(F.lit(name).alias("log"), F.explode(F.array(*pairs)).alias("c")).select(
        "log", "c.check", "c.row_count"
    )


def change_log_checks(logs: ChangeLogs) -> DataFrame:
    """Record counts per log and data-quality check, all nine checks for every log.

    Rows are first grouped by their key and change columns, which identify a
    change record, so replays collapse into one row with a copy count and no
    payload (such as long comment texts) is shuffled.
    """
    parts = []
    for name, df in logs.by_name().items():
        spec = LOG_SPECS[name]
        copies = df.groupBy(TENANT, spec.key, *CHANGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
        n, ct = F.col("_copies"), F.col("change_type")

        def where(cond):
            return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

        totals = copies.agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
            where(F.col("org_id").isNull()).alias("null_org_id"),
            where(F.col("source_timestamp").isNull()).alias("null_source_timestamp"),
            where(F.col("change_sequence_number").isNull()).alias("null_sequence_number"),
            where(ct.isNull()).alias("null_change_type"),
            where(is_tombstone()).alias("deletes"),
            where(ct.isNotNull() & ~ct.isin("INSERT", "UPDATE", "DELETE")).alias("unknown_change_type"),
            F.coalesce(F.sum(n - 1), F.lit(0)).alias("replayed_rows"),
        )
        live = current_state(df, spec.key).agg(F.count(F.lit(1)).alias("live_keys"))
        parts.append(_stack(name, totals, list(CHECKS[:-1])))
        parts.append(_stack(name, live, ["live_keys"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
