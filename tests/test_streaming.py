"""Streaming jobs equal their batch counterparts, whatever the batch boundaries."""

import dataclasses
import datetime as dt
import uuid
from pathlib import Path

import pytest
from compare import spark_rows
from golden import golden_logs
from pyspark.sql import functions as F

from cohortmetrics.operators.cohort import current_status, denial_commented_orders
from cohortmetrics.plans.report import logs_as_of, rolling_rows, run_instant
from cohortmetrics.plans.upsert import read_report_table, seed_report_table, upsert_report
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources import load_logs, read_stored_report
from cohortmetrics.sources.change_logs import LOG_SPECS
from cohortmetrics.streaming import alerts, refresh, state

AS_OF = dt.date(2025, 9, 1)


def workdir(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def land(spark, tables_dir, root, logs, pieces=3, keep=None):
    """Write each log as ``pieces`` slices (by a hash of the record) into landing folders."""
    folders = {}
    for name in logs:
        spec = LOG_SPECS[name]
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*[f.name for f in spec.schema.fields])
        piece = F.pmod(F.xxhash64("uuid"), F.lit(pieces))
        for i in range(pieces) if keep is None else keep:
            df.where(piece == i).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        folders[name] = f"{root}/{name}"
    return folders


def test_status_stream_equals_batch(spark, small_tables_dir):
    work = workdir(spark, "status")
    landing = land(spark, small_tables_dir, f"{work}/landing", ["status_log"])
    got = refresh.track_current_status(spark, landing["status_log"], work)
    want = current_status(load_logs(spark, small_tables_dir))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_denial_stream_resumes_from_checkpoint(spark, small_tables_dir):
    work = workdir(spark, "denial")
    landing = land(spark, small_tables_dir, f"{work}/landing", ["order_log", "comment_log"], keep=[0])
    refresh.track_denial_commented_orders(spark, landing["order_log"], landing["comment_log"], work)
    land(spark, small_tables_dir, f"{work}/landing", ["order_log", "comment_log"], keep=[1, 2])
    got = refresh.track_denial_commented_orders(spark, landing["order_log"], landing["comment_log"], work)
    want = denial_commented_orders(load_logs(spark, small_tables_dir))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_report_refresh_equals_rolling_restatement(spark, small_tables_dir):
    work = workdir(spark, "refresh")
    table = f"{work}/report"
    seed_report_table(read_stored_report(spark, f"{small_tables_dir}/report_rows.parquet"), table)
    logs = ["order_log", "status_log", "demographics_log", "comment_log"]
    landing = land(spark, small_tables_dir, f"{work}/landing", logs, pieces=2)
    got = refresh.refresh_rolling_report(spark, landing, table, work, AS_OF, files_per_trigger=1)
    want = rolling_rows(load_logs(spark, small_tables_dir), AS_OF, run_instant())
    cols = [c for c in want.columns if c != "last_updated"]
    assert spark_rows(got, cols) == spark_rows(want, cols)
    assert got.groupBy("org_id", "report_date").count().where("count > 1").count() == 0


def table_files(table):
    return {p: p.stat().st_mtime_ns for p in Path(table.removeprefix("file:")).rglob("*.parquet")}


def test_a_batch_restates_only_what_it_reaches(spark):
    """Org_b's only order is deleted: its row goes, and org_a's files stay as they are."""
    work, as_of, golden = workdir(spark, "reach"), dt.date(2024, 1, 31), golden_logs(spark)
    landing = {name: f"{work}/landing/{name}" for name in LOG_SPECS}
    for name, log in golden.by_name().items():
        log.coalesce(1).write.parquet(landing[name])
    upsert_report(spark, f"{work}/report", rolling_rows(golden, dt.date(2023, 12, 8), run_instant(), days=1), f"{work}/first")
    run = lambda: {(r.org_id, r.report_date.day) for r in refresh.refresh_rolling_report(
        spark, landing, f"{work}/report", work, as_of, days=30).collect()}
    assert run() == {("org_a", 8), ("org_a", 9), ("org_b", 5)}
    before = table_files(f"{work}/report")
    gone = golden.orders.where("order_id = 'o11'").withColumns({"change_type": F.lit("DELETE"), "source_timestamp": F.lit(run_instant())})
    gone.write.mode("append").parquet(landing["order_log"])
    assert run() == {("org_a", 8), ("org_a", 9)}
    after = table_files(f"{work}/report")
    assert {p.parent.parent.name for p in before.keys() ^ after.keys()} == {"org_id=org_b"}
    assert read_report_table(spark, f"{work}/report").where("org_id = 'org_b'").isEmpty()


def test_reports_from_compacted_state_equal_those_from_the_logs(spark, small_tables_dir):
    work = workdir(spark, "state")
    landing = land(spark, small_tables_dir, f"{work}/landing", list(LOG_SPECS))
    state.run_change_streams(spark, landing, f"{work}/state", f"{work}/checkpoint", files_per_trigger=2)
    compacted, full = state.compact_state(spark, f"{work}/state", f"{work}/compacted"), load_logs(spark, small_tables_dir)
    assert compacted.orders.count() == full.orders.select("org_id", "order_id").distinct().count()

    got, want = (rolling_rows(logs, AS_OF, run_instant()).drop("last_updated") for logs in (compacted, full))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan and "source_timestamp" not in plan  # nothing is ranked
    assert plan.count("BroadcastHashJoin [org_id") >= 3  # the other logs are filtered by the orders before their shuffle
    scans = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(created_at" in line for line in scans)


def test_streams_go_on_from_a_compacted_state(spark, small_tables_dir):
    work = workdir(spark, "compaction")
    landing = land(spark, small_tables_dir, f"{work}/landing", ["status_log"], keep=[0, 1])["status_log"]
    refresh.track_current_status(spark, landing, work)
    state.compact_state(spark, f"{work}/state", f"{work}/compacted")
    land(spark, small_tables_dir, f"{work}/landing", ["status_log"], keep=[2])
    got = refresh.track_current_status(spark, landing, work, state_dir=f"{work}/compacted")
    want = current_status(load_logs(spark, small_tables_dir))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_compacted_state_cannot_show_the_past(spark, small_tables_dir):
    logs = dataclasses.replace(load_logs(spark, small_tables_dir), newest_only=True)
    with pytest.raises(ValueError):
        logs_as_of(logs, run_instant())


def test_alerts_work_only_on_orders_that_can_be_denials(spark, monkeypatch):
    """One of 300 invented orders is denied; an approval that landed together with the denial takes its alert back."""
    work, at = workdir(spark, "alerts"), dt.datetime(2025, 3, 3)
    landing = {name: f"{work}/landing/{name}" for name in (*alerts.LOGS, alerts.LANDINGS)}

    def arrive(name, rows):
        schema = alerts.LANDING_SCHEMA if name == alerts.LANDINGS else LOG_SPECS[name].schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.mode("append").parquet(landing[name])

    def version(order, number, **columns):
        return {"org_id": "a", "order_id": order, "source_timestamp": at, "change_sequence_number": number,
                "uuid": f"{order}-{number}", "change_type": "INSERT", **columns}

    def landed(log, rows):
        return [{"uuid": row["uuid"], "log": log, "landed_at": at} for row in rows]

    seen, timeline = [], alerts.order_timeline
    monkeypatch.setattr(alerts, "order_timeline", lambda logs, *rest, **more: seen.append(logs.orders.count()) or timeline(logs, *rest, **more))
    orders = [version(f"o{i}", 1) for i in range(300)]
    statuses = [version(f"o{i}", 2, master_auth_status="pending" if i else "Denied") for i in range(300)]
    for name, rows in (("order_log", orders), ("status_log", statuses), ("comment_log", [])):
        arrive(name, rows)
        arrive(alerts.LANDINGS, landed(name, rows))
    run = lambda: [tuple(row) for row in alerts.raise_denial_alerts(spark, landing, work).collect()]
    assert run() == [("a", "o0", at, "status")]
    assert seen[0] < 30
    approval = [version("o0", 3, master_auth_status="approved")]
    arrive("status_log", approval)
    arrive(alerts.LANDINGS, landed("status_log", approval))
    assert run() == []
