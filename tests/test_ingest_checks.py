"""The counts of the change-log checks on a small log worked out by hand."""

import datetime as dt
import dataclasses

from cohortmetrics.operators.diagnostics import change_log_checks
from cohortmetrics.sources import STATUS_LOG, load_logs


def test_all_nine_checks(spark, small_tables_dir):
    at = lambda hour: dt.datetime(2025, 5, 1, hour, tzinfo=dt.timezone.utc)
    names = ["org_id", "order_id", "master_auth_status", "source_timestamp", "change_sequence_number", "uuid", "change_type"]
    rows = [
        ("t", "a", "pending", at(1), "1", "u1", "INSERT"),
        ("t", "a", "pending", at(1), "1", "u1", "INSERT"),  # delivered twice
        ("t", "a", "authorized", at(2), "2", "u2", "UPDATE"),
        ("t", "b", "pending", at(1), "3", "u3", "INSERT"),
        ("t", "b", None, at(3), "4", "u4", "DELETE"),
        ("t", "c", "pending", None, None, "u5", None),
        ("t", "d", "pending", at(1), "6", "u6", "delete"),  # not the exact text, so the key lives
        (None, "e", "pending", at(1), "7", "u7", "INSERT"),
    ]
    fields = {f.name: f.dataType.simpleString() for f in STATUS_LOG.schema.fields}
    sequence = int if fields["change_sequence_number"] != "string" else str
    rows = [(*r[:4], None if r[4] is None else sequence(r[4]), *r[5:]) for r in rows]
    log = spark.createDataFrame(rows, ", ".join(f"{n} {fields[n]}" for n in names))
    logs = dataclasses.replace(load_logs(spark, small_tables_dir), statuses=log)
    found = {r.check: r.row_count for r in change_log_checks(logs).where("log = 'status_log'").collect()}
    assert found == {
        "rows": 8, "null_org_id": 1, "null_source_timestamp": 1, "null_sequence_number": 1, "null_change_type": 1,
        "deletes": 1, "unknown_change_type": 1, "replayed_rows": 1, "live_keys": 3,
    }
