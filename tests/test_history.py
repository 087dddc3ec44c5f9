"""The history of many runs equals separate runs over what had landed by then."""

import datetime as dt

from compare import diff, spark_rows
from pyspark.sql import functions as F

from cohortmetrics.plans import history, report
from cohortmetrics.sources import load_logs
from cohortmetrics.sources.change_logs import LOG_SPECS, ChangeLogs

FIRST = dt.datetime(2025, 3, 3, 5, 30, tzinfo=dt.timezone.utc)


def test_runs_equal_reports_over_landed_records(spark, small_tables_dir, tmp_path):
    logs = load_logs(spark, small_tables_dir)
    landings = spark.read.parquet(f"{small_tables_dir}/landings.parquet")
    table = str(tmp_path / "history")
    rows = history.rows_of_runs(logs, landings, FIRST, 120)
    history.store_runs(rows, table)
    versions = history.report_versions(spark, table).cache()
    columns = [c for c in report.PUBLISHED_COLUMNS if c not in ("last_updated", "report_month")]
    for day in (0, 45, 119):
        run_at = FIRST + dt.timedelta(days=day)
        landed = landings.where(F.col("landed_at") <= F.lit(run_at))
        seen = logs.map(lambda name, df: df.join(landed.where(F.col("log") == name), "uuid", "left_semi"))
        want = spark_rows(report.rolling_rows(seen, run_at.date(), run_at), columns)
        got = spark_rows(versions.where(F.col("run_at") == F.lit(run_at)), columns)
        assert got == want, diff(got, want)

    stored = versions.count()
    history.store_runs(rows.where(F.col("run_date") == dt.date(2025, 4, 17)), table)
    assert history.report_versions(spark, table).count() == stored
    assert versions.where("version = 1 and not changed").isEmpty() and not versions.where("not changed").isEmpty()


def test_orders_are_kept_per_change_and_not_per_run(spark):
    day = FIRST - dt.timedelta(hours=6)

    def log(name, *rows):
        spec = LOG_SPECS[name]
        changes = [(day, n, f"{name}-{n}", "INSERT") for n in range(len(rows))]
        tail = ("text",) if spec.optional else ()
        return spark.createDataFrame([(*row, *change, *tail) for row, change in zip(rows, changes)], spec.schema)

    logs = ChangeLogs(
        log("order_log", *((f"o{n}", "org", f"m{n}", "MRI", None, None, day) for n in range(3))),
        log("status_log", ("o0", "org", "pending"), ("o0", "org", "approved")),
        log("demographics_log", ("d1", "org", "o1", "m8"), ("d2", "org", "o1", "m9")),
        log("comment_log"),
    )
    later = {"status_log-1": 10, "demographics_log-1": 4}
    landings = spark.createDataFrame(
        [(r.uuid, name, day + dt.timedelta(days=later.get(r.uuid, 0))) for name, df in logs.by_name().items() for r in df.collect()],
        "uuid string, log string, landed_at timestamp")
    spans = history.case_spans(logs, landings, FIRST, 50).collect()
    got = sorted((r.mrn, r["_from"], r["_until"], r.total_value is not None) for r in spans)
    assert got == [("m0", 0, 10, False), ("m0", 10, 50, True), ("m2", 0, 50, False), ("m8", 0, 50, False), ("m9", 4, 50, False)]
    rows = history.rows_of_runs(logs, landings, FIRST, 50).orderBy("run_at").collect()
    assert [r.cases_added for r in rows] == [3] * 4 + [4] * 26
    assert {r.non_allotted_mrns for r in rows} == {"m0, m2, m8", "m0, m2, m8, m9"}
