"""Work lists, turnaround and restatement changes, worked out by hand on small made-up logs."""

import datetime as dt

import golden
import pytest
from golden import BASE, d, golden_logs

from cohortmetrics.operators import worklist
from cohortmetrics.plans.upsert import restatement_changes

MINUTE = 1 / 60


def test_hours_to_the_first_decision(spark):
    got = worklist.assignee_turnaround(worklist.order_turnaround(golden_logs(spark))).collect()
    rows = {(r.org_id, r.report_month, r.assignee): tuple(r)[3:] for r in got}
    assert rows == {
        # o1 decided after 581.5 hours and two minutes, o7 after 568 and one; o8 has no status.
        ("org_a", "2024-01_summary", "agent_1"): (3, 2, pytest.approx(574.75 + 1.5 * MINUTE), pytest.approx(581.5 + 2 * MINUTE)),
        ("org_a", "2024-01_summary", "agent_2"): (1, 1, pytest.approx(570 + MINUTE), pytest.approx(570 + MINUTE)),
        # o2 is denied, o3 pending, and the status of o5 was deleted.
        ("org_a", "2024-01_summary", "unassigned"): (3, 1, pytest.approx(571 + MINUTE), pytest.approx(571 + MINUTE)),
        ("org_a", "2023-12_summary", "agent_1"): (2, 1, pytest.approx(1314 + MINUTE), pytest.approx(1314 + MINUTE)),
        ("org_b", "2024-01_summary", "agent_1"): (1, 0, None, None),
    }


@pytest.mark.parametrize("count, median, most", [(1, 1, 1), (2, 1.5, 2), (10, 5.5, 9), (11, 6, 10), (20, 10.5, 18)])
def test_quantiles_across_bins(spark, count, median, most):
    rows = spark.createDataFrame([("a", k) for k in range(count, 0, -1)] + [("a", None), ("b", -7)], "name string, value long")
    got = {r.name: (r.median, r.p90) for r in worklist.exact_quantiles(rows, ["name"], "value", 3).collect()}
    assert got == {"a": (median, most), "b": (-7, -7)}


def test_open_orders_and_coverage_of_service_dates(spark, monkeypatch):
    monkeypatch.setattr(golden, "STATUSES", [
        *golden.STATUSES, ("o8", "in_review", "5/1/a", "INSERT"), ("o9", "Cancelled ", "1/1/a", "INSERT")])
    monkeypatch.setattr(golden, "COMMENTS", [
        *golden.COMMENTS, ("c6", "o8", "note", "7/1/a", "INSERT"), ("c7", "o8", None, "3/1/a", None), ("c8", "o8", "note", "9/1/a", "DELETE")])
    progress = worklist.order_progress(golden_logs(spark))
    alerts = worklist.open_order_alerts(progress, d("2024-01-21")).collect()
    assert {(r.org_id, r.order_id): tuple(r)[2:] for r in alerts} == {
        ("org_a", "o5"): (None, None, "", True, 0, None, True),
        ("org_a", "o8"): (None, None, "in_review", False, 2, (BASE + dt.timedelta(minutes=7)).replace(tzinfo=None), False),
        ("org_b", "o11"): (d("2024-01-20"), -1, "", False, 0, None, True),
    }
    coverage = worklist.service_date_coverage(progress).collect()
    assert {(r.org_id, r.date_of_service): tuple(r)[2:] for r in coverage} == {
        ("org_a", None): (4, 0, 2),
        ("org_a", d("2024-01-20")): (2, 2, 0),
        ("org_a", d("2024-01-21")): (2, 0, 0),
        ("org_a", d("2024-01-22")): (1, 1, 0),
        ("org_b", d("2024-01-20")): (1, 0, 1),
    }


def test_each_restated_date_is_inserted_updated_left_equal_or_kept(spark):
    columns = (
        "org_id string, report_date date, cases_added long, unique_cases_added long, allotted_cases_pct double, "
        "non_allotted_mrns string, authorized_count long, nar_count long, auth_pending_count long, denial_count long, "
        "first_pass_approval_rate_pct double, denial_value_usd double, total_scans_value_usd double"
    )

    def row(day, cases, patients="", denied=0.0):
        return ("org_a", d(day), cases, cases, 80.0, patients, 1, 1, 1, 1, 50.0, denied, 300.0)

    fresh = spark.createDataFrame([
        row("2024-01-08", 5), row("2024-01-09", 5, None), row("2024-01-10", 5, "p1"), row("2024-01-11", 5, "", 10.0), row("2024-01-12", 5),
    ], columns)
    stored = spark.createDataFrame([
        row("2024-01-09", 5), row("2024-01-09", 5, None),  # two equal copies
        row("2024-01-10", 5, "p1"), row("2024-01-10", 9, "p1"),  # one copy differs
        row("2024-01-11", 5, "", 20.0),  # only the value differs
        row("2024-01-15", 3),  # no cases any more
        row("2024-01-12", 5), row("2023-11-01", 7),  # the latter is not restated
    ], columns)
    dates = spark.sql("select explode(sequence(date'2024-01-08', date'2024-01-15')) as report_date")
    got = restatement_changes(fresh, stored, dates).collect()
    assert {r.report_date.day: tuple(r)[2:] for r in got} == {
        8: ("insert", 0, None, 5), 9: ("same", 2, 5, 5), 10: ("update", 2, 9, 5), 11: ("update", 1, 5, 5),
        12: ("same", 1, 5, 5), 15: ("kept", 1, 3, None),
    }
