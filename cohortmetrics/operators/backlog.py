"""How many orders were undecided on each day, how old they were and what they were worth.

Every order is reduced to the days on which it opened, closed or changed.  These
are summed per tenant, creation date and day before any day is filled in, so the
rest of the work grows with the calendar and not with the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import local_date
from cohortmetrics.functions.labels import label_in
from cohortmetrics.functions.measures import MONEY
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators.cohort import ORDER_KEYS
from cohortmetrics.rules import DEFAULT_RULES, ReportRules

OLD_AFTER_DAYS = 30
CANCELLED = "cancelled"


def backlog_changes(timeline: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sums per ``(org_id, report_date, day)`` of the orders that joined or left the backlog.

    ``timeline`` is that of :func:`~cohortmetrics.operators.timeline.order_timeline`
    with whole days in its column ``day``.  An order whose creation date or price
    changes while it is open leaves with the old values and joins with the new
    ones, but neither opens nor closes.
    """
    ended = [*rules.authorized, *rules.nar, *rules.denied, CANCELLED]
    is_open = (
        F.coalesce(F.col("details.live"), F.lit(False)) & F.col("details.created_at").isNotNull()
        & ~label_in("auth_status", ended) & ~F.col("has_denial_comment"))
    entry = F.struct(
        local_date("details.created_at", rules.time_zone).alias("report_date"),
        price_by_pattern("details.regimen_name", rules.price_rules).alias("price"))
    now = F.when(is_open, entry)
    states = timeline.select(*ORDER_KEYS, "day", now.alias("now"))
    states = states.withColumn("before", F.lag("now").over(Window.partitionBy(*ORDER_KEYS).orderBy("day")))
    moved = states.where(~F.col("now").eqNullSafe(F.col("before")))

    def change(side: str, other: str, sign: int) -> Column:
        return F.struct(F.col(side).alias("entry"), F.lit(sign).alias("sign"), F.col(other).isNull().alias("real"))

    sides = F.explode(F.array(change("now", "before", 1), change("before", "now", -1)))
    changes = moved.select("org_id", "day", sides.alias("c")).where("c.entry is not null")
    return changes.groupBy("org_id", F.col("c.entry.report_date").alias("report_date"), "day").agg(
        F.sum("c.sign").alias("orders"),
        F.count_if(F.col("c.real") & (F.col("c.sign") > 0)).alias("opened"),
        F.count_if(F.col("c.real") & (F.col("c.sign") < 0)).alias("closed"),
        F.sum(F.col("c.sign") * F.col("c.entry.price")).alias("value"),
    )


def backlog_by_day(changes: DataFrame, tenants: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """One row per tenant and each of ``days`` days from ``first_day``.

    Day 0 of ``changes`` is the day before ``first_day``, against which the first
    day's opened and closed orders are counted.
    """
    by_day = Window.partitionBy("org_id", "report_date").orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), F.lit(days + 1))
    levels = changes.select(
        "org_id", "report_date", "day", (until - 1).alias("last_day"),
        F.sum("orders").over(by_day).alias("orders"), F.sum("value").over(by_day).alias("value")).where("orders > 0")
    levels = levels.withColumn("day", F.explode(F.sequence("day", "last_day"))).drop("last_day")
    spine = tenants.select("org_id", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
    rows = spine.unionByName(levels, allowMissingColumns=True).unionByName(
        changes.select("org_id", "day", "opened", "closed"), allowMissingColumns=True)
    date = F.date_add(F.lit(first_day), F.col("day") - 1)
    old = F.datediff("snapshot_date", "report_date") > OLD_AFTER_DAYS

    def total(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return rows.where("day > 0").withColumn("snapshot_date", date).groupBy("org_id", "snapshot_date").agg(
        total("orders").alias("open_orders"),
        total("opened").alias("opened"),
        total("closed").alias("closed"),
        total(F.when(old, F.col("orders"))).alias("over_30_days"),
        F.min("report_date").alias("oldest_report_date"),
        total("value").cast(MONEY).alias("open_value_usd"),
    )
