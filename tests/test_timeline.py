"""Status stretches, repeat orders and alerts of small hand-worked histories."""

import datetime as dt

from golden import UTC

from cohortmetrics.operators.denials import next_granted
from cohortmetrics.operators.timeline import status_instants, status_stretches
from cohortmetrics.plans.status_history import merge_statuses, read_status_history
from cohortmetrics.sources.change_logs import COMMENT_LOG, DEMOGRAPHICS_LOG, ORDER_LOG, STATUS_LOG, ChangeLogs
from cohortmetrics.streaming.alerts import denials_by_landing


def at(day, hour=0):
    return dt.datetime(2024, 5, day, hour, tzinfo=UTC)


def statuses(spark, *rows):
    """Rows are (order, status, instant, sequence number, change type) of one tenant."""
    return spark.createDataFrame([(o, "org_a", s, t, n, f"{o}{t}{n}", c) for o, s, t, n, c in rows], STATUS_LOG.schema)


def stretches(df):
    rows = df.selectExpr("order_id", "auth_status", "unix_seconds(valid_from)", "unix_seconds(valid_to)").collect()
    return {(o, s, dt.datetime.fromtimestamp(a, UTC), b and dt.datetime.fromtimestamp(b, UTC)) for o, s, a, b in rows}


def test_late_records_split_and_join_stretches(spark, tmp_path):
    table = str(tmp_path / "history")
    first = statuses(
        spark, ("o1", "pending", at(1), 1, "INSERT"), ("o1", " Pending", at(1, 5), 1, None), ("o1", "pending", at(4), 1, "UPDATE"),
        ("o1", "approved", at(9), 1, "UPDATE"), ("o2", "denied", at(2), 1, "INSERT"), ("o2", "denied", at(3), 1, "DELETE"),
        ("o2", "denied", at(3, 1), 1, "INSERT"), ("o3", None, at(2), 1, "INSERT"), ("o3", "pending", None, 1, "INSERT"))
    merge_statuses(first, table)
    want = {("o1", "pending", at(1), at(9)), ("o1", "approved", at(9), None), ("o2", "denied", at(2), at(3)),
            ("o2", "denied", at(3, 1), None), ("o3", "", at(2), None)}
    assert stretches(read_status_history(spark, table)) == want

    late = statuses(spark, ("o1", "in_review", at(2), 1, "UPDATE"), ("o1", "pending", at(9), 2, "UPDATE"), ("o2", "denied", at(3), 2, "UPDATE"))
    want = {("o1", "pending", at(1), at(2)), ("o1", "in_review", at(2), at(4)), ("o1", "pending", at(4), None),
            ("o2", "denied", at(2), None), ("o3", "", at(2), None)}
    for _ in range(2):
        merge_statuses(late, table)
        assert stretches(read_status_history(spark, table)) == want
    assert stretches(status_stretches(status_instants(first.unionByName(late)))) == want


def test_next_granted_order_is_strictly_later(spark):
    rows = [("a", "k", at(1, 1), False), ("b", "k", at(1, 1), True), ("c", "k", at(1, 3), True), ("d", "k", at(1, 3), True),
            ("e", "k", at(1, 4), False), ("f", "k", at(7), False), ("g", "k", at(8), True), ("h", "k", at(9), False),
            ("i", None, at(1), False), ("a", "other", at(1, 1), False), ("j", "other", at(1, 2), True)]
    cases = spark.createDataFrame([("org_a", *r) for r in rows], "org_id string, order_id string, case_key string, created_at timestamp, granted boolean")
    got = {r.order_id: r.replaced_by for r in next_granted(cases).collect()}
    assert got == {"a": "j", "e": "g", "f": "g", "h": None}


def test_alert_waits_for_the_order_and_outlasts_the_denial(spark):
    def landed(spec, *rows):
        return spark.createDataFrame(list(rows), spec.schema.add("landed_at", "timestamp"))

    def order(name, when):
        return (name, "org_a", "p", "MRI", None, "agent_1", at(1), at(1), 1, name, "INSERT", when)

    logs = ChangeLogs(
        landed(ORDER_LOG, order("o1", at(3)), order("o2", at(1)), order("o3", at(1))),
        landed(STATUS_LOG, ("o1", "org_a", "denied", at(1), 1, "s1", "INSERT", at(2)), ("o2", "org_a", "rejected", at(2), 1, "s2", "INSERT", at(5)),
               ("o3", "org_a", "denied", at(1), 1, "s3", "INSERT", at(6)), ("o3", "org_a", "approved", at(2), 1, "s4", "UPDATE", at(6))),
        spark.createDataFrame([], DEMOGRAPHICS_LOG.schema.add("landed_at", "timestamp")),
        landed(COMMENT_LOG, ("c1", "org_a", "o1", "Denial ", at(1), 1, "c1", "INSERT", None, at(3)),
               ("c2", "org_a", "o2", "denial", at(1), 1, "c2", "INSERT", None, at(4)), ("c2", "org_a", "o2", "denial", at(2), 1, "c3", "DELETE", None, at(5))))
    got = {(r.order_id, r.day, r.reason) for r in denials_by_landing(logs).selectExpr("*", "day(alerted_at) AS day").collect()}
    assert got == {("o1", 3, "both"), ("o2", 4, "comment")}
