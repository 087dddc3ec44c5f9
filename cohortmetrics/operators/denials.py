"""What became of denied orders, and which payers deny more than their requests explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.labels import label_in, normalize_label, normalize_label_keep_null
from cohortmetrics.functions.measures import MONEY
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators.cdc import is_tombstone
from cohortmetrics.operators.cohort import (
    ORDER_KEYS,
    attach_status,
    creation_cohort,
    current_orders,
    current_status,
    outcome_classes,
)
from cohortmetrics.operators.timeline import status_instants, status_stretches
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources.change_logs import ChangeLogs

CANCELLED = "cancelled"
UNKNOWN_PAYER = "unknown"


# ---------------------------------------------------------------- recovery


def first_denials(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(org_id, order_id, denied_at)``: the earliest record that ever denied an order, by status or comment."""
    by_status = logs.statuses.where(label_in(normalize_label("master_auth_status"), rules.denied))
    by_comment = logs.comments.where(label_in(normalize_label_keep_null("comment_type"), rules.denial_comment_types))
    columns = [*ORDER_KEYS, "source_timestamp", "change_type"]
    records = by_status.select(*columns).unionByName(by_comment.select(*columns)).where(~is_tombstone())
    return records.dropna(subset=columns[:3]).groupBy(*ORDER_KEYS).agg(F.min("source_timestamp").alias("denied_at"))


def next_granted(cases: DataFrame) -> DataFrame:
    """``(org_id, order_id, replaced_by)``: the next granted order of the same case, if any.

    ``cases`` holds ``(org_id, order_id, case_key, created_at, granted)``; an order
    can have several cases.  A case can recur very often, so its days are worked on
    apart, and of all later days only the earliest granted order is passed on.
    """
    case = ["org_id", "case_key"]
    earliest = F.min(F.when(F.col("granted"), F.struct("created_at", "order_id")))
    rows = cases.where("case_key is not null").withColumn("_at", F.unix_micros("created_at")).withColumn("_day", F.to_date("created_at"))
    days = rows.groupBy(*case, "_day").agg(earliest.alias("_granted"))
    after = Window.partitionBy(*case).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*case, "_day", F.min("_granted").over(after).alias("_later"))
    later_that_day = Window.partitionBy(*case, "_day").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_same_day", earliest.over(later_that_day)).where(~F.col("granted")).join(days, [*case, "_day"])
    return found.groupBy(*ORDER_KEYS).agg(F.min(F.coalesce("_same_day", "_later"))["order_id"].alias("replaced_by"))


def denial_recovery(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every live order that was ever denied, with how it ended and its price.

    ``overturned``: granted by a status that began after the first denial;
    ``disputed``: granted otherwise, so both are on record; ``replaced``: a later
    order of the same case was granted; ``lost``: denied or cancelled; ``open``.
    """
    checkpoint_root(logs.orders.sparkSession)
    granted = label_in("auth_status", [*rules.authorized, *rules.nar])
    orders = current_orders(logs).where(F.col("created_at").isNotNull()).select(
        *ORDER_KEYS, "created_at", price_by_pattern("regimen_name", rules.price_rules).alias("value_usd"))
    orders = attach_status(orders, current_status(logs)).withColumn("granted", granted)
    orders = orders.join(first_denials(logs, rules), ORDER_KEYS, "left").checkpoint()

    keys = creation_cohort(logs, rules, with_status=False).select(*ORDER_KEYS, "case_key").distinct()
    cases = orders.where(F.col("granted") | F.col("denied_at").isNotNull()).join(keys, ORDER_KEYS)
    held = status_stretches(status_instants(logs.statuses)).where("valid_to is null")
    denied = (
        orders.where(F.col("denied_at").isNotNull())
        .join(held.select(*ORDER_KEYS, "valid_from"), ORDER_KEYS, "left")
        .join(next_granted(cases), ORDER_KEYS, "left")
    )
    outcome = (
        F.when(F.col("granted") & (F.col("valid_from") > F.col("denied_at")), "overturned")
        .when(F.col("granted"), "disputed")
        .when(F.col("replaced_by").isNotNull(), "replaced")
        .when(label_in("auth_status", [*rules.denied, CANCELLED]), "lost")
        .otherwise("open")
    )
    return denied.select(*ORDER_KEYS, "denied_at", outcome.alias("outcome"), "replaced_by", "value_usd")


# ---------------------------------------------------------------- payers


def payer_scorecard(logs: ChangeLogs, requests: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Denials per tenant and payer beside those that average payers would have made of the same requests.

    Orders are first counted per tenant, payer and kind of request (procedure and
    requirement).  The average share of denials of each kind comes from these
    counts, so no order is joined or sorted by its kind.
    """
    kind = ["procedure_code", "requirement"]
    rows = outcome_classes(logs, rules).join(requests.select("order_id", "payer", *kind), "order_id", "left")
    name = F.coalesce(F.nullif(normalize_label("payer"), F.lit("")), F.lit(UNKNOWN_PAYER))
    denial = F.col("row_type") == "denial"
    price = price_by_pattern("regimen_name", rules.price_rules)
    counts = rows.withColumn("payer", name).groupBy("org_id", "payer", *kind).agg(
        F.count(F.lit(1)).alias("orders"), F.count("row_type").alias("resolved"), F.count_if(denial).alias("denials"),
        F.sum(F.when(denial, price)).alias("value"))
    everyone = Window.partitionBy(*kind)
    share = F.sum("denials").over(everyone) / F.sum("resolved").over(everyone)
    expected = F.when(F.col("resolved") > 0, F.col("resolved") * share).otherwise(F.lit(0.0))
    return counts.withColumn("expected", expected).groupBy("org_id", "payer").agg(
        F.sum("orders").alias("orders"), F.sum("resolved").alias("resolved"), F.sum("denials").alias("denials"),
        F.sum("expected").alias("expected_denials"), F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("denial_value_usd"))
