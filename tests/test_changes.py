"""Reports brought up to date after changes equal full runs, and nothing else is computed or written."""

import datetime as dt
import uuid
from pathlib import Path

from compare import diff, spark_rows
from golden import golden_logs
from pyspark.sql import functions as F

from cohortmetrics.operators import changes as reach, metrics
from cohortmetrics.operators.changes import affected_dates, logs_behind
from cohortmetrics.plans import history, jobs, publish, report, upsert
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources import load_logs
from cohortmetrics.sources.change_logs import ChangeLogs

FIRST, NEXT = jobs.KNOWN_FIRST, jobs.KNOWN_NEXT
MEASURES = [c for c in report.PUBLISHED_COLUMNS if c != "last_updated"]


def only(logs, name, condition):
    """The records of one log that meet the condition, and none of the others."""
    return logs.map(lambda log, df: df.where(condition if log == name else "false"))


def dates(df):
    return sorted((r.org_id, r.report_date.isoformat()) for r in df.collect())


def test_records_reach_the_dates_of_their_orders(spark):
    logs = golden_logs(spark)
    assert dates(affected_dates(logs, only(logs, "status_log", "order_id = 'o2'"))) == [("org_a", "2024-01-08")]
    assert dates(affected_dates(logs, only(logs, "comment_log", "id = 'c3'"))) == [("org_a", "2024-01-08")]
    followed = dates(affected_dates(logs, only(logs, "order_log", "order_id = 'o11'")))
    assert followed[0] == ("org_b", "2024-01-05") and followed[-1] == ("org_b", "2024-02-04") and len(followed) == 31
    assert dates(affected_dates(logs, only(logs, "demographics_log", "id = 'd4'")))[0] == ("org_a", "2024-01-08")
    assert dates(affected_dates(logs, only(logs, "order_log", "false"))) == []


def test_a_moved_or_deleted_record_reaches_its_old_order(spark):
    logs = golden_logs(spark)
    version = dict(source_timestamp=F.lit(NEXT), uuid=F.lit("z"))
    moved = logs.comments.where("id = 'c1'").withColumns({**version, "order_id": F.lit("o10")})
    gone = logs.demographics.where("id = 'd1'").withColumns({**version, "order_id": F.lit(None).cast("string"), "change_type": F.lit("DELETE")})
    later = logs.orders.where("order_id = 'o11'").withColumns({**version, "created_at": F.col("created_at") - F.expr("interval 5 days")})
    changes = ChangeLogs(later, logs.statuses.limit(0), gone, moved)
    after = ChangeLogs(logs.orders.unionByName(later), logs.statuses, logs.demographics.unionByName(gone), logs.comments.unionByName(moved))
    found = dates(affected_dates(after, changes))
    assert {("org_a", "2023-12-08"), ("org_a", "2024-01-08"), ("org_b", "2023-12-31"), ("org_b", "2024-01-05")} <= set(found)
    assert ("org_a", "2023-12-09") not in found


def test_report_after_changes_equals_a_full_run(spark, tables_dir):
    got = jobs.report_change_refresh(spark, tables_dir).cache()
    landings = spark.read.parquet(f"{tables_dir}/landings.parquet")

    def full(instant):
        landed = landings.where(F.col("landed_at") <= F.lit(instant))
        known = load_logs(spark, tables_dir).map(lambda name, df: df.join(landed.where(F.col("log") == name), "uuid", "left_semi"))
        return {(r.org_id, r.report_date): r for r in report.backfill_rows(known, jobs.START, instant, jobs.SUMMARY_END).collect()}

    old, new = full(FIRST), full(NEXT)
    values = lambda row: tuple(row[c] for c in MEASURES)
    want = {k: new[k] if k in new and (k not in old or values(old[k]) != values(new[k])) else old[k] for k in old.keys() | new.keys()}
    found = {(r.org_id, r.report_date): r for r in got.collect()}
    assert len(found) == got.count() and found == want
    assert len({r.last_updated for r in found.values()}) == 2


def test_only_orders_of_the_dates_and_their_case_history_are_joined(spark, small_tables_dir, monkeypatch):
    seen, build = [], metrics.creation_cohort
    monkeypatch.setattr(metrics, "creation_cohort", lambda *args, **more: seen.append(build(*args, **more)) or seen[-1])
    first, last = dt.date(2025, 8, 4), dt.date(2025, 8, 8)
    report.published_rows(load_logs(spark, small_tables_dir), first, last, NEXT)
    earliest, latest = seen[0].agg(F.min("report_date"), F.max("report_date")).first()
    assert first - dt.timedelta(days=30) <= earliest <= latest <= last


def test_affected_dates_within_bounds_are_those_of_all_dates(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    changed = only(logs, "order_log", "crc32(order_id) % 20 = 0")
    first, last = dt.date(2025, 6, 2), dt.date(2025, 6, 20)
    inside = [d for d in dates(affected_dates(logs, changed)) if first.isoformat() <= d[1] <= last.isoformat()]
    assert inside and dates(affected_dates(logs, changed, first=first, last=last)) == inside


def test_dates_with_many_orders_get_the_same_rows(spark, small_tables_dir, monkeypatch):
    logs = load_logs(spark, small_tables_dir)
    some = spark.createDataFrame([(r.org_id, dt.date(2025, 6, d)) for r in logs.orders.select("org_id").distinct().collect() for d in (4, 18)],
                                 "org_id string, report_date date")
    few = spark_rows(report.rows_of_dates(logs, some, NEXT), report.PUBLISHED_COLUMNS)
    monkeypatch.setattr(reach, "MOST_SENT_ORDERS", 0)
    assert logs_behind(logs, some) is logs
    assert few and spark_rows(report.rows_of_dates(logs, some, NEXT), report.PUBLISHED_COLUMNS) == few


def files(table):
    return {p: p.stat().st_mtime_ns for p in Path(table.removeprefix("file:")).rglob("*.parquet")}


def test_changes_of_one_tenant_write_only_its_changed_months(spark, small_tables_dir):
    logs = load_logs(spark, small_tables_dir)
    table = f"{checkpoint_root(spark)}/changed-{uuid.uuid4().hex[:8]}"
    publish.update_range(logs, table, jobs.START, jobs.BACKFILL_END)
    before = files(table)
    tenant, day = report.backfill_rows(logs, dt.date(2025, 5, 5), NEXT, dt.date(2025, 5, 9)).select("org_id", "report_date").first()
    order = logs_behind(logs, spark.createDataFrame([(tenant, day)], "org_id string, report_date date")).orders.where(
        F.to_date(F.col("created_at") + F.expr("interval 330 minutes")) == F.lit(day)).first()
    denied = logs.statuses.limit(1).select(*(F.lit(v).cast(logs.statuses.schema[c].dataType).alias(c) for c, v in {
        **dict.fromkeys(logs.statuses.columns), "order_id": order.order_id, "org_id": tenant, "master_auth_status": "denied",
        "source_timestamp": dt.datetime(2025, 12, 1), "uuid": "made up"}.items()))
    changed = ChangeLogs(logs.orders, logs.statuses.unionByName(denied), logs.demographics, logs.comments)
    records = ChangeLogs(logs.orders.limit(0), denied, logs.demographics.limit(0), logs.comments.limit(0))
    assert dates(affected_dates(changed, records)) == [(tenant, day.isoformat())]

    publish.update_changed(changed, records, table)
    after = files(table)
    written = {p.parent for p in after.keys() ^ before.keys()}
    assert [(p.parent.name, p.name) for p in written] == [(f"org_id={tenant}", f"report_month={day:%Y-%m}_summary")]
    want = spark_rows(report.backfill_rows(changed, jobs.START, NEXT, jobs.BACKFILL_END), MEASURES)
    got = spark_rows(upsert.read_report_table(spark, table), MEASURES)
    assert got == want, diff(got, want)
    publish.update_changed(changed, records, table)
    assert files(table) == after


def test_landed_records_carry_their_first_delivery(spark, small_tables_dir):
    landings = spark.read.parquet(f"{small_tables_dir}/landings.parquet")
    landed = history.landed_logs(load_logs(spark, small_tables_dir), landings, FIRST)
    first = landings.where("log = 'order_log'").groupBy("uuid").agg(F.min("landed_at").alias("landed_at"))
    assert landed.orders.join(first, ["uuid", "landed_at"], "left_anti").count() == 0
    assert landed.orders.where(F.col("landed_at") > F.lit(FIRST)).count() == 0 < landed.orders.count()
