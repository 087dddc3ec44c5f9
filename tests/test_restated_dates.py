"""Repeated restatement of the same dates, the sheet export's cells, and the publishing switches."""

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from test_upsert import fresh_rows, stored_rows

from cohortmetrics.plans import export, report, upsert
from cohortmetrics.rules import DEFAULT_RULES
from cohortmetrics.session import check_missing, checkpoint_root
from cohortmetrics.sources import load_logs

JAN = dt.date(2024, 1, 1)


def day(n):
    return JAN + dt.timedelta(days=n - 1)


@pytest.fixture
def tmp(spark):
    return f"{checkpoint_root(spark)}/restated-{uuid.uuid4().hex[:8]}"


def test_restatement_leaves_the_rows_of_other_runs(spark, tmp):
    table, base = f"{tmp}/report", f"{tmp}/base"
    upsert.seed_report_table(stored_rows(spark, tmp), table)
    upsert.snapshot_table(spark, table, base)

    def restate(name, days, first, last):
        upsert.restate_dates(spark, base, table, fresh_rows(spark, map(day, days)), f"{tmp}/{name}", day(first), day(last))

    def dates(origin):
        rows = upsert.read_report_table(spark, table).where((F.col("origin") == origin) & (F.col("report_date") >= F.lit(JAN)))
        return sorted(r.report_date.day for r in rows.collect())

    restate("one", [8, 9], 8, 12)
    assert (dates("fresh"), dates("stored")) == ([8, 9], [10])
    upsert.upsert_report(spark, table, fresh_rows(spark, [day(2)]), f"{tmp}/backfill")
    restate("two", [9], 8, 12)  # the 8th lost its cases: its stored row returns, and the backfilled 2nd stays
    assert (dates("fresh"), dates("stored")) == ([2, 9], [8, 10])
    restate("three", [10], 10, 14)  # the 9th has left the window and stays
    assert (dates("fresh"), dates("stored")) == ([2, 9, 10], [8])


def test_unfinished_copy_is_made_anew(spark, tmp):
    upsert.seed_report_table(stored_rows(spark, tmp), f"{tmp}/report")
    upsert.read_report_table(spark, f"{tmp}/report").limit(0).write.parquet(f"{tmp}/base")
    upsert.snapshot_table(spark, f"{tmp}/report", f"{tmp}/base")
    assert upsert.read_report_table(spark, f"{tmp}/base").count() == 4


def test_export_keeps_spaces_and_leading_zeros(spark, tmp):
    # Made-up patient ids that differ in outer spaces only.
    rows = fresh_rows(spark, [day(2)]).withColumns({"org_id": F.lit("007"), "non_allotted_mrns": F.lit(" MRN1, MRN1 ")})
    export.export_report(rows, tmp)
    back = export.read_exported_report(spark, tmp).first()
    assert (back.org_id, back.non_allotted_mrns) == ("007", " MRN1, MRN1 ")


def test_gate_follows_its_switches(spark, small_tables_dir):
    logs, end = load_logs(spark, small_tables_dir), dt.date(2025, 3, 31)
    def reasons(**switches):
        gate = report.publish_gate(logs, dt.date(2025, 3, 1), end, dataclasses.replace(DEFAULT_RULES, **switches))
        return {r.reason for r in gate.select("reason").distinct().collect()}

    assert reasons() == {None, "weekend", "no_cases"}
    assert "weekend" not in reasons(skip_weekends=False)
    assert "no_cases" not in reasons(require_cases=False)


def test_only_missing_paths_count_as_missing(spark):
    with pytest.raises(AnalysisException) as found:
        spark.range(1).select("nothing")
    with pytest.raises(AnalysisException):
        check_missing(found.value)
