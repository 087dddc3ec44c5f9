"""How orders developed: the status each held from when to when, and its state at every step.

Both results come from the versions of the change logs alone, in any row order
and with any number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import MICROS_PER_DAY
from cohortmetrics.functions.labels import label_in, normalize_label, normalize_label_keep_null
from cohortmetrics.operators.cdc import is_tombstone, leading_versions, newest_versions
from cohortmetrics.operators.cohort import ORDER_KEYS
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs

INSTANT_KEYS = [*ORDER_KEYS, "source_timestamp"]


# ---------------------------------------------------------------- status history


def status_instants(statuses: DataFrame) -> DataFrame:
    """The version that counts at each instant of an order, with its normalized status, NULL for a deletion.

    Versions without a tenant or an instant are left out.
    """
    timed = statuses.where("org_id is not null and source_timestamp is not null")
    status = F.when(~is_tombstone(), normalize_label("master_auth_status"))
    return newest_versions(timed, INSTANT_KEYS).select(*INSTANT_KEYS, "change_sequence_number", "uuid", status.alias("auth_status"))


def status_stretches(instants: DataFrame) -> DataFrame:
    """Longest unbroken stretches of one status per order; ``valid_to`` is NULL for the one that still holds.

    ``instants`` has one row per order and instant.  An order can hold a large
    share of all rows, so its days are worked on apart.  What a day needs to know
    of the others, the status before it and the next change after it, comes from
    one row per order and day.
    """
    status = F.struct("auth_status")
    in_day = Window.partitionBy(*ORDER_KEYS, "_day").orderBy("source_timestamp")
    day = F.floor(F.unix_micros("source_timestamp") / MICROS_PER_DAY)
    steps = instants.select(*INSTANT_KEYS, "auth_status", day.alias("_day")).withColumn("_before", F.lag(status).over(in_day))
    steps = steps.where(~F.col("_before").eqNullSafe(status))
    opening = F.col("_before").isNull()

    days = steps.groupBy(*ORDER_KEYS, "_day").agg(
        F.min_by(status, "source_timestamp").alias("_first"),
        F.max_by(status, "source_timestamp").alias("_last"),
        F.min("source_timestamp").alias("_first_at"),
        F.min(F.when(~opening, F.col("source_timestamp"))).alias("_second_at"),
    )
    latest_first = Window.partitionBy(*ORDER_KEYS).orderBy(F.desc("_day"))
    days = days.withColumn("_changes", ~F.lead("_last").over(latest_first).eqNullSafe(F.col("_first")))
    change = F.when(F.col("_changes"), F.col("_first_at")).otherwise(F.col("_second_at"))
    later = F.min(change).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*ORDER_KEYS, "_day", "_changes", later.alias("_later"))

    starts = steps.join(days, [*ORDER_KEYS, "_day"]).where(~opening | F.col("_changes"))
    ended = starts.withColumn("valid_to", F.coalesce(F.lead("source_timestamp").over(in_day), "_later"))
    return ended.where(F.col("auth_status").isNotNull()).select(
        *ORDER_KEYS, "auth_status", F.col("source_timestamp").alias("valid_from"), "valid_to")


# ---------------------------------------------------------------- state at every step


def order_timeline(
    logs: ChangeLogs, seen: str, rules: ReportRules = DEFAULT_RULES, columns: Sequence[str] = ("created_at", "regimen_name")
) -> DataFrame:
    """State of every order after each step at which one of its records became known.

    ``seen`` is a column of all logs that says when a version became known: a
    run's number or an instant.  Each row ``(org_id, order_id, <seen>)`` holds
    ``details`` (``live`` and the order's ``columns``, NULL before the order is
    known), ``auth_status`` ('' without one) and
    ``has_denial_comment``, as the current state would be over all versions
    known by then.  An order has at most one row per step.
    """
    details = F.struct((~is_tombstone()).alias("live"), *columns)
    orders = leading_versions(logs.orders, "order_id", seen).select(*ORDER_KEYS, seen, details.alias("details"))
    status = F.when(is_tombstone(), F.lit("")).otherwise(normalize_label("master_auth_status"))
    statuses = leading_versions(logs.statuses, "order_id", seen).select(*ORDER_KEYS, seen, status.alias("auth_status"))

    comments = leading_versions(logs.comments, "id", seen)
    comments = comments.withColumn("_end", F.lead(seen).over(Window.partitionBy("org_id", "id").orderBy(seen)))
    denial = label_in(normalize_label_keep_null("comment_type"), rules.denial_comment_types)
    bounds = F.array(
        F.struct(F.col(seen).alias("at"), F.lit(1).alias("change")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change")))
    objections = comments.where(~is_tombstone() & denial & F.col("order_id").isNotNull()).select(
        *ORDER_KEYS, F.explode(bounds).alias("b")).where("b.at is not null").select(
        *ORDER_KEYS, F.col("b.at").alias(seen), F.col("b.change").alias("_objections"))

    steps = orders.unionByName(statuses, allowMissingColumns=True).unionByName(objections, allowMissingColumns=True)
    steps = steps.groupBy(*ORDER_KEYS, seen).agg(
        F.max("details").alias("details"), F.max("auth_status").alias("auth_status"), F.sum("_objections").alias("_objections"))
    so_far = Window.partitionBy(*ORDER_KEYS).orderBy(seen).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        *ORDER_KEYS,
        seen,
        F.last("details", ignorenulls=True).over(so_far).alias("details"),
        F.coalesce(F.last("auth_status", ignorenulls=True).over(so_far), F.lit("")).alias("auth_status"),
        (F.coalesce(F.sum("_objections").over(so_far), F.lit(0)) > 0).alias("has_denial_comment"),
    )
