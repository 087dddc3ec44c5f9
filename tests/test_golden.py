"""The hand-worked golden case: counting rules, tombstones, ties, fan-out, repeats."""

import datetime as dt

from golden import EXPECTED, golden_logs
from pyspark.sql import functions as F

from cohortmetrics.operators.cohort import creation_cohort, current_orders, first_seen_flags
from cohortmetrics.operators.metrics import daily_summary, report_measures, value_measures
from cohortmetrics.plans.report import published_rows

START, END = dt.date(2023, 12, 8), dt.date(2024, 1, 10)
RUN_AT = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)


def test_live_orders(spark):
    live = {(r.org_id, r.order_id) for r in current_orders(golden_logs(spark)).collect()}
    assert ("org_a", "o6") not in live
    assert ("org_a", "o2") in live and ("org_b", "o11") in live
    assert len(live) == 10


def test_order_level_values_match_hand_worked_report(spark):
    rows = value_measures(golden_logs(spark), start=START, end=END).where("org_id = 'org_a'").collect()
    got = {r.report_date: (int(r.denial_value_usd), int(r.total_scans_value_usd)) for r in rows}
    want = {d: v[-2:] for d, v in EXPECTED.items() if v[-1] > 0}
    assert got == want


def test_first_seen_window_boundaries(spark):
    cohort = creation_cohort(golden_logs(spark), with_status=False)
    flags = {(r.order_id, r.demo_id): r.first_seen for r in first_seen_flags(cohort, 30).collect()}
    assert flags[("o2", "d3")] is False  # 30 days after o9
    assert flags[("o3", None)] is True  # 31 days after o10
    assert flags[("o7", None)] is True and flags[("o1", None)] is True  # same-day copies
    assert flags[("o5", None)] is True  # NULL case key


def test_published_rows_skip_weekends_and_empty_dates(spark):
    rows = published_rows(golden_logs(spark), START, END, RUN_AT).where("org_id = 'org_a'").collect()
    by_day = {r.report_date: r for r in rows}
    assert set(by_day) == {dt.date(2023, 12, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 9)}
    assert by_day[dt.date(2024, 1, 9)].first_pass_approval_rate_pct == 0.0
    assert by_day[dt.date(2024, 1, 9)].non_allotted_mrns is None
    assert by_day[dt.date(2024, 1, 8)].report_month == "2024-01_summary"
    assert all(r.last_updated == RUN_AT.replace(tzinfo=None) for r in rows)


def test_summary_has_a_row_for_every_weekday(spark):
    s = daily_summary(golden_logs(spark), START, END).where("org_id = 'org_a'")
    assert s.where(F.col("report_date") == dt.date(2024, 1, 10)).first().cases_added == 0
    assert s.where(F.col("report_date") == dt.date(2023, 12, 9)).count() == 0


def test_row_order_and_replays_change_nothing(spark):
    logs = golden_logs(spark)
    shuffled = logs.map(lambda _n, df: df.unionByName(df).orderBy(F.rand(7)))
    a = report_measures(logs, start=START, end=END).collect()
    b = report_measures(shuffled, start=START, end=END).collect()
    assert sorted(a) == sorted(b)


def test_measures_match_hand_worked_report(spark):
    rows = report_measures(golden_logs(spark), start=START, end=END).where("org_id = 'org_a'").collect()
    got = {
        r.report_date: (
            r.cases_added,
            r.unique_cases_added,
            r.allotted_cases_pct,
            r.non_allotted_mrns,
            r.authorized_count,
            r.nar_count,
            r.auth_pending_count,
            r.denial_count,
            r.first_pass_approval_rate_pct,
            int(r.denial_value_usd),
            int(r.total_scans_value_usd),
        )
        for r in rows
    }
    assert got == EXPECTED
