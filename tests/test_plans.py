"""Plan shape: top-1 per key is a partial window limit, no Python runs in the hot path,
and the number of scans does not grow with the number of report dates."""

import datetime as dt

from pyspark.sql import functions as F

from cohortmetrics.operators.cdc import rank_versions
from cohortmetrics.operators.cohort import current_status
from cohortmetrics.plans.report import published_rows
from cohortmetrics.sources import load_logs

RUN_AT = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_uses_partial_window_group_limit(spark, small_tables_dir):
    plan = plan_text(current_status(load_logs(spark, small_tables_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_plan_has_no_python_and_fixed_scan_count(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    one = plan_text(published_rows(logs, dt.date(2025, 8, 29), dt.date(2025, 8, 29), RUN_AT))
    many = plan_text(published_rows(logs, dt.date(2025, 3, 3), dt.date(2025, 8, 31), RUN_AT))
    for plan in (one, many):
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert one.count("FileScan") == many.count("FileScan")


def test_rank_versions_spreads_a_hot_key(spark):
    # A made-up log where one key holds most versions, ranked across 6 range partitions.
    rows = [("t", "hot", i // 3, i) for i in range(300)] + [("t", f"k{i}", 1, i) for i in range(40)]
    df = spark.createDataFrame(rows, "org_id string, order_id string, source_timestamp long, change_sequence_number long")
    df = df.withColumn("source_timestamp", F.timestamp_seconds("source_timestamp")).withColumn(
        "uuid", F.col("change_sequence_number").cast("string")
    )
    ranked = rank_versions(df, "order_id", partitions=6)
    got = {(r.order_id, r.change_sequence_number): r.version_rank for r in ranked.collect()}
    assert [got[("hot", i)] for i in range(299, -1, -1)] == list(range(1, 301))
    assert all(got[(f"k{i}", i)] == 1 for i in range(40))
