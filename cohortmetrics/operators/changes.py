"""Which tenants and dates a set of change records can alter.

A record belongs to an order.  It can alter the figures of every local date on
which any version of that order was created: the date that the order leaves
and the one that it joins.  An order or demographics record can also change the
order's case, and with it whether the same case counts as new during the
following days.  Status and comment records leave the case alone.

Nothing here compares the state before and after the records, so running the
same records twice names the same dates.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import local_date
from cohortmetrics.operators.cohort import ORDER_KEYS
from cohortmetrics.operators.window import MOST_SENT_ORDERS
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs

RECORD_KEYS = ["org_id", "id"]


def changed_orders(logs: ChangeLogs, changes: ChangeLogs) -> DataFrame:
    """``(org_id, order_id, case_changed)`` for the orders that ``changes`` belong to.

    ``logs`` hold the changes and the versions before them.  A demographics or
    comment record can move to another order, and its deletion may name none, so
    the orders of all its versions count.
    """
    direct = [(changes.orders, True), (changes.statuses, False)]
    for log, own, moves in ((logs.demographics, changes.demographics, True), (logs.comments, changes.comments, False)):
        direct.append((log.join(own.select(*RECORD_KEYS).distinct(), RECORD_KEYS, "left_semi"), moves))
    parts = [log.select(*ORDER_KEYS, F.lit(moves).alias("case_changed")) for log, moves in direct]
    orders = parts[0]
    for part in parts[1:]:
        orders = orders.unionByName(part)
    return orders.where("org_id is not null and order_id is not null").groupBy(*ORDER_KEYS).agg(
        F.bool_or("case_changed").alias("case_changed"))


def affected_dates(
    logs: ChangeLogs,
    changes: ChangeLogs,
    rules: ReportRules = DEFAULT_RULES,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """``(org_id, report_date)``, each once, whose figures ``changes`` can alter, from ``first`` to ``last`` if given.

    Versions created too early or too late to reach these dates are left out before the join.
    """
    created = logs.orders.where("created_at is not null").select(
        *ORDER_KEYS, local_date("created_at", rules.time_zone).alias("created_on"))
    wanted = F.lit(True)
    if first is not None:
        created = created.where(F.col("created_on") >= F.lit(first - dt.timedelta(days=rules.lookback_days)))
        wanted = wanted & (F.col("report_date") >= F.lit(first))
    if last is not None:
        created = created.where(F.col("created_on") <= F.lit(last))
        wanted = wanted & (F.col("report_date") <= F.lit(last))
    dates = created.join(changed_orders(logs, changes), ORDER_KEYS).groupBy("org_id", "created_on").agg(
        F.max(F.when(F.col("case_changed"), F.lit(rules.lookback_days)).otherwise(F.lit(0))).alias("days"))
    return dates.select("org_id", F.explode(F.sequence("created_on", F.date_add("created_on", F.col("days")))).alias("report_date")).where(wanted).distinct()


def logs_of_orders(logs: ChangeLogs, orders: DataFrame) -> ChangeLogs:
    """All versions of ``orders`` (unique ``org_id, order_id``) and of every record that ever belonged to one.

    Whole keys are kept or left out, so the newest version of each stays the newest.
    """

    def records(log: DataFrame) -> DataFrame:
        ids = log.join(orders, ORDER_KEYS, "left_semi").select(*RECORD_KEYS).distinct()
        return log.join(ids, RECORD_KEYS, "left_semi")

    own = lambda log: log.join(orders, ORDER_KEYS, "left_semi")
    return dataclasses.replace(logs, orders=own(logs.orders), statuses=own(logs.statuses),
                               demographics=records(logs.demographics), comments=records(logs.comments))


def logs_behind(logs: ChangeLogs, dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> ChangeLogs:
    """All versions that the figures of ``dates`` rest on: their orders and those of the case history before them.

    If these orders are too many to be sent to every task, the logs come back
    whole: picking the orders out would then shuffle every log once more than
    ranking it does.
    """
    first = F.date_sub("report_date", rules.lookback_days)
    days = dates.select("org_id", F.explode(F.sequence(first, F.col("report_date"))).alias("_day")).distinct()
    created = logs.orders.select(*ORDER_KEYS, local_date("created_at", rules.time_zone).alias("_day"))
    behind = created.join(days, ["org_id", "_day"], "left_semi").select(*ORDER_KEYS)
    if behind.count() > MOST_SENT_ORDERS:
        return logs
    return logs_of_orders(logs, F.broadcast(behind.distinct()))
