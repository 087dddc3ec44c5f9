"""Reading only what a run's dates need from the change logs.

In a compacted state every order has one row, so :func:`logs_for_dates` filters
it by ``created_at``, a range that the Parquet scan uses to skip row groups.  In
a raw log an order's creation instant can change between versions; there the
whole log is ranked first, which sends one row per order and input partition
through the shuffle, and the report's own date filter follows.

The other logs have no creation instant.  In a compacted state they are filtered
by the orders that are left, before any shuffle, as long as these are few enough
to be sent to every task; otherwise the join to the cohort's orders prunes them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from cohortmetrics.sources.change_logs import ChangeLogs

# Local dates differ from UTC dates by less than a day in every zone, so
# this margin on each side of the UTC range covers any report time zone.
ZONE_MARGIN = dt.timedelta(days=1)

#: Orders whose keys, some tens of bytes each, may be sent to every task.
MOST_SENT_ORDERS = 500_000


def creation_range(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants bounding every order created on a local date from start to end."""
    lo = dt.datetime.combine(start, dt.time.min, dt.timezone.utc) - ZONE_MARGIN
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time.min, dt.timezone.utc) + ZONE_MARGIN
    return lo, hi


def logs_for_dates(logs: ChangeLogs, start: dt.date, end: dt.date) -> ChangeLogs:
    """The logs, without the orders that a compacted state shows to lie outside start to end."""
    if not logs.newest_only:
        return logs
    lo, hi = creation_range(start, end)
    created = F.col("created_at")
    orders = logs.orders.where((created >= F.lit(lo)) & (created < F.lit(hi)))
    own = orders.select("org_id", "order_id")
    if own.limit(MOST_SENT_ORDERS + 1).count() > MOST_SENT_ORDERS:
        return dataclasses.replace(logs, orders=orders)
    filtered = [log.join(F.broadcast(own), ["org_id", "order_id"], "left_semi") for log in (logs.statuses, logs.demographics, logs.comments)]
    return ChangeLogs(orders, *filtered, newest_only=True)
