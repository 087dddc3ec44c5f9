"""A small made-up set of change logs whose report is worked out by hand.

Versions are written ``t/seq/uuid``: the source timestamp is ``t`` minutes
after 2024-02-01 00:00 UTC.  Tenant ``org_a`` unless given.
"""

import datetime as dt

from cohortmetrics.sources.change_logs import (
    COMMENT_LOG,
    DEMOGRAPHICS_LOG,
    ORDER_LOG,
    STATUS_LOG,
    ChangeLogs,
)

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 2, 1, tzinfo=UTC)


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def version(v):
    t, seq, uuid = v.split("/")
    return BASE + dt.timedelta(minutes=int(t)), int(seq), uuid


def d(text):
    return dt.date.fromisoformat(text) if text else None


ORDERS = [
    # order_id, patient, regimen, service date, assignee, created_at, version, change type, tenant
    ("o1", "p1", "PET/CT", "2024-01-20", "Unassigned", "2024-01-07 18:30:00", "1/1/a", "INSERT", "org_a"),
    ("o1", "p1", "PET/CT", "2024-01-20", "agent_1", "2024-01-07 18:30:00", "2/1/a", "UPDATE", "org_a"),
    ("o2", "p2", "MRI brain", "2024-01-21", " UNASSIGNED ", "2024-01-08 05:00:00", "1/1/a", None, "org_a"),
    ("o3", "p3", "CT chest", None, None, "2024-01-08 18:29:59", "1/1/a", "INSERT", "org_a"),
    ("o4", "p4", "US abdomen", "2024-01-22", "agent_2", "2024-01-08 06:00:00", "1/1/a", "INSERT", "org_a"),
    ("o5", None, "CTA neck", None, "", "2024-01-08 07:00:00", "1/1/a", "INSERT", "org_a"),
    ("o6", "p6", "X-ray", None, "agent_1", "2024-01-08 07:30:00", "1/1/b", "INSERT", "org_a"),
    ("o6", "p6", "X-ray", None, "agent_1", "2024-01-08 07:30:00", "1/2/a", "DELETE", "org_a"),
    ("o7", "p1", "PET/CT", "2024-01-20", "agent_1", "2024-01-08 08:00:00", "1/1/a", "INSERT", "org_a"),
    ("o8", "p8", "X-ray", None, "agent_1", "2024-01-08 18:30:00", "1/1/a", "INSERT", "org_a"),
    ("o9", "p2", "MRI brain", "2024-01-21", "agent_1", "2023-12-09 06:00:00", "1/1/a", "INSERT", "org_a"),
    ("o10", "p3", "CT chest", None, "agent_1", "2023-12-08 06:00:00", "1/1/a", "INSERT", "org_a"),
    ("o11", "p1", "PET/CT", "2024-01-20", "agent_1", "2024-01-05 06:00:00", "1/1/a", "INSERT", "org_b"),
]
STATUSES = [
    ("o1", "pending", "1/9/a", "INSERT"),
    ("o1", "approved", "2/1/a", "UPDATE"),
    ("o2", " Denied ", "1/1/a", "INSERT"),
    ("o3", "pending", "1/1/a", "INSERT"),
    ("o4", "no_auth_required", "1/1/a", "INSERT"),
    ("o5", "approved", "1/1/a", "INSERT"),
    ("o5", "approved", "2/1/a", "DELETE"),
    ("o7", "pending", "1/1/a", "INSERT"),
    ("o7", "approved", "1/1/b", "UPDATE"),
    ("o10", "rejected", "1/1/a", "INSERT"),
]
DEMOGRAPHICS = [
    ("d1", "o4", "m4a", "1/1/a", "INSERT"),
    ("d2", "o4", "m4b", "1/1/a", "INSERT"),
    ("d3", "o2", None, "1/1/a", "INSERT"),
    ("d4", "o3", "m3", "1/1/a", "INSERT"),
    ("d4", "o3", "m3", "2/1/a", "DELETE"),
]
COMMENTS = [
    ("c1", "o1", "denial", "1/1/a", "INSERT"),
    ("c2", "o1", " DENIAL", "1/1/a", "INSERT"),
    ("c3", "o3", "denial", "1/1/a", "INSERT"),
    ("c4", "o5", "denial", "1/1/a", "INSERT"),
    ("c4", "o5", "denial", "2/1/a", "DELETE"),
    ("c5", "o7", None, "1/1/a", "INSERT"),
]


def golden_logs(spark) -> ChangeLogs:
    orders = [
        (o, org, p, r, d(sd), a, ts(c), *version(v), ct)
        for o, p, r, sd, a, c, v, ct, org in ORDERS
    ]
    statuses = [(o, "org_a", s, *version(v), ct) for o, s, v, ct in STATUSES]
    demo = [(i, "org_a", o, p, *version(v), ct) for i, o, p, v, ct in DEMOGRAPHICS]
    comments = [(i, "org_a", o, t, *version(v), ct, None) for i, o, t, v, ct in COMMENTS]
    return ChangeLogs(
        spark.createDataFrame(orders, ORDER_LOG.schema),
        spark.createDataFrame(statuses, STATUS_LOG.schema),
        spark.createDataFrame(demo, DEMOGRAPHICS_LOG.schema),
        spark.createDataFrame(comments, COMMENT_LOG.schema),
    )


# report_date: cases, unique, allotted %, non-allotted, authorized, NAR, pending, denials,
# first pass %, denial $, total $
EXPECTED = {
    dt.date(2023, 12, 8): (1, 1, 100.0, None, 0, 0, 0, 1, 0.0, 1000, 1000),
    dt.date(2023, 12, 9): (1, 1, 100.0, None, 0, 0, 0, 0, None, 0, 0),
    dt.date(2024, 1, 8): (7, 6, 57.1, "p2, p3", 2, 2, 1, 3, 40.0, 4000, 15300),
    dt.date(2024, 1, 9): (1, 1, 100.0, None, 0, 0, 0, 0, None, 0, 0),
}
