"""What every scheduled run published, worked out for many past runs at once.

A run sees the records that had landed by its start.  An order stays as it is
over a span of runs, until another of its records lands, so what all runs saw of
it is a short list of spans.  Joins, case history and patient lists work on these
spans; only the sums per date have a row for every run.

The history table has one partition per run date.  Storing a run again replaces
its own partition, and no run touches another's.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import MICROS_PER_DAY, is_weekend, local_date, month_label
from cohortmetrics.functions.labels import label_in, normalize_label
from cohortmetrics.functions.measures import MONEY, count_where, safe_pct
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators.cdc import is_tombstone, leading_versions
from cohortmetrics.operators.cohort import ORDER_KEYS, case_key, outcome_class
from cohortmetrics.operators.metrics import KEYS
from cohortmetrics.operators.timeline import order_timeline
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.session import shared_work_dir
from cohortmetrics.sources.change_logs import ChangeLogs, log_path
from cohortmetrics.sources.report_store import MEASURE_COLUMNS


def _micros(instant: dt.datetime) -> int:
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def landed_logs(logs: ChangeLogs, landings: DataFrame, until: dt.datetime) -> ChangeLogs:
    """The records that had landed by ``until``, with the instant ``landed_at`` of their first delivery.

    They are stored once in the shared folder, so later cuts by that instant are filters of a scan.
    """
    spark = landings.sparkSession
    folder = shared_work_dir(spark, "landed-logs")

    def landed(name: str, log: DataFrame) -> DataFrame:
        first = landings.where((F.col("log") == name) & (F.col("landed_at") <= F.lit(until))).groupBy("uuid").agg(
            F.min("landed_at").alias("landed_at"))
        log.drop("landed_at").join(first, "uuid").write.parquet(log_path(folder, name))
        return spark.read.parquet(log_path(folder, name))

    return logs.map(landed)


def first_run_after(instant: str, first_run: dt.datetime) -> Column:
    """Number, from 0, of the first daily run at or after an instant."""
    return F.greatest(F.lit(0), F.ceil((F.unix_micros(instant) - F.lit(_micros(first_run))) / MICROS_PER_DAY).cast("int"))


def known_logs(logs: ChangeLogs, landings: DataFrame, first_run: dt.datetime, runs: int) -> ChangeLogs:
    """The records that any run saw; ``_from`` numbers the first run that did."""

    def known(name: str, log: DataFrame) -> DataFrame:
        seen = landings.where(F.col("log") == name).groupBy("uuid").agg(F.min("landed_at").alias("_landed"))
        arrived = log.join(seen, "uuid").withColumn("_from", first_run_after("_landed", first_run))
        return arrived.where(F.col("_from") < runs).drop("_landed")

    return logs.map(known)


def order_spans(logs: ChangeLogs, first_day: dt.date, runs: int, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live orders with the runs, from ``_from`` to before ``_until``, over which nothing about them changed.

    Runs are left out that need an order neither for their report nor for its case history.
    """
    columns = ("created_at", "regimen_name", "patient_id", "date_of_service", "assigned_to_name")
    states = order_timeline(logs, "_from", rules, columns)
    until = F.coalesce(F.lead("_from").over(Window.partitionBy(*ORDER_KEYS).orderBy("_from")), F.lit(runs))
    live = states.withColumn("_until", until).where("details.live and details.created_at is not null")
    orders = live.select(*ORDER_KEYS, "details.*", "auth_status", "has_denial_comment", "_from", "_until").withColumn(
        "report_date", local_date("created_at", rules.time_zone))
    age = F.datediff("report_date", F.lit(first_day))
    return (
        orders.withColumn("_from", F.greatest("_from", age))
        .withColumn("_until", F.least("_until", age + rules.rolling_days + rules.lookback_days))
        .where("_from < _until").drop("live", "created_at")
    )


def patient_spans(demographics: DataFrame, runs: int) -> DataFrame:
    """The patients that an order's demographics records name, from run ``_begin`` to before ``_end``.

    Runs in which an order with records has no live one get a row without a
    patient.  In every run exactly one row of an order is ``primary``, so sums per
    order can use these rows.
    """
    leading = leading_versions(demographics, "id", "_from")
    until = F.coalesce(F.lead("_from").over(Window.partitionBy("org_id", "id").orderBy("_from")), F.lit(runs))
    live = leading.withColumn("_until", until).where(~is_tombstone() & F.col("order_id").isNotNull())

    by_start = Window.partitionBy(*ORDER_KEYS).orderBy("_from", "id")
    covered = F.max("_until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = live.select(
        *ORDER_KEYS, "patient_id", "_from", "_until", F.coalesce(covered, F.lit(0)).alias("_covered"),
        F.lead("_from").over(by_start).isNull().alias("_last"))

    def piece(patient: Column, begin: Column, end: Column, primary: bool) -> Column:
        return F.struct(patient.alias("demo_patient_id"), begin.alias("_begin"), end.alias("_end"), F.lit(primary).alias("primary"))

    patient, nobody = F.col("patient_id"), F.lit(None).cast("string")
    start, end, covered = F.col("_from"), F.col("_until"), F.col("_covered")
    pieces = F.array(
        piece(patient, start, F.least(end, covered), False),
        piece(patient, F.greatest(start, covered), end, True),
        piece(nobody, covered, start, True),
        piece(nobody, F.greatest(end, covered), F.when(F.col("_last"), F.lit(runs)), True),
    )
    return spans.select(*ORDER_KEYS, F.explode(pieces).alias("p")).select(*ORDER_KEYS, "p.*").where("_begin < _end")


def case_spans(
    logs: ChangeLogs, landings: DataFrame, first_run: dt.datetime, runs: int, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Counts and values of cohort rows per case, date, patient and span of runs that saw them alike."""
    known = known_logs(logs, landings, first_run, runs)
    orders = order_spans(known, _first_day(first_run, rules), runs, rules)
    rows = orders.join(patient_spans(known.demographics, runs), ORDER_KEYS, "left")
    rows = rows.withColumn("_from", F.greatest("_from", "_begin")).withColumn("_until", F.least("_until", "_end")).where("_from < _until")
    mrn = F.coalesce("demo_patient_id", "patient_id")
    rows = (
        rows.withColumn("mrn", mrn)
        .withColumn("case_key", case_key(F.col("regimen_name"), F.col("mrn"), F.col("date_of_service")))
        .withColumn("unassigned", label_in(normalize_label("assigned_to_name"), rules.unassigned))
        .withColumn("row_type", F.when(F.coalesce("primary", F.lit(True)), outcome_class(rules)))
        .withColumn("price", price_by_pattern("regimen_name", rules.price_rules))
    )
    status = F.col("auth_status")
    return rows.groupBy("org_id", "case_key", "report_date", "mrn", "_from", "_until").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(~F.col("unassigned")).alias("allotted"),
        F.bool_or("unassigned").alias("waiting"),
        count_where(label_in(status, rules.authorized)).alias("authorized"),
        count_where(label_in(status, rules.nar)).alias("nar"),
        count_where(label_in(status, rules.pending)).alias("pending"),
        count_where(label_in(status, rules.denied) | F.col("has_denial_comment")).alias("denials"),
        F.sum(F.when(F.col("row_type") == "denial", F.col("price"))).alias("denial_value"),
        F.sum(F.when(F.col("row_type").isNotNull(), F.col("price"))).alias("total_value"),
    )


def _first_day(first_run: dt.datetime, rules: ReportRules) -> dt.date:
    return first_run.astimezone(ZoneInfo(rules.time_zone)).date()


def _covers(span: Column, run: Column) -> Column:
    return (span["_from"] <= run) & (run < span["_until"])


def measures_of_runs(spans: DataFrame, first_day: dt.date, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Measures per tenant, weekday and ``run`` that reports on it; ``spans`` are read twice.

    Spans are unfolded to runs only where they are summed at once, so what is
    shuffled grows with the changes of orders and not with the number of runs.
    """
    span = F.struct("_from", "_until")
    earlier = Window.partitionBy("org_id", "case_key").orderBy(F.unix_date("report_date")).rangeBetween(-rules.lookback_days, -1)
    history = F.collect_set(F.when(F.col("case_key").isNotNull(), span)).over(earlier)
    last = F.least(F.col("_until"), F.datediff("report_date", F.lit(first_day)) + rules.rolling_days) - 1
    own = spans.withColumn("_history", history).where(~is_weekend("report_date") & (F.col("_from") <= last))
    unfolded = own.withColumn("run", F.explode(F.sequence("_from", last)))
    repeated = F.exists("_history", lambda s: _covers(s, F.col("run")))
    sums = unfolded.groupBy(*KEYS, "run").agg(
        F.sum("rows").alias("cases_added"),
        F.sum(F.when(repeated, F.lit(0)).otherwise(F.col("rows"))).alias("unique_cases_added"),
        F.sum("allotted").alias("allotted"),
        F.sum("authorized").alias("authorized_count"),
        F.sum("nar").alias("nar_count"),
        F.sum("pending").alias("auth_pending_count"),
        F.sum("denials").alias("denial_count"),
        F.sum("denial_value").cast(MONEY).alias("denial_value_usd"),
        F.sum("total_value").cast(MONEY).alias("total_scans_value_usd"),
    )
    waiting = spans.where("waiting and mrn is not null").groupBy(*KEYS).agg(
        F.array_sort(F.collect_set(F.struct("mrn", "_from", "_until"))).alias("_waiting"))
    names = F.array_distinct(F.transform(F.filter("_waiting", lambda s: _covers(s, F.col("run"))), lambda s: s["mrn"]))
    auth, denials = F.col("authorized_count"), F.col("denial_count")
    return (
        sums.join(waiting, KEYS, "left")
        .withColumn("non_allotted_mrns", F.when(F.size(names) > 0, F.array_join(names, ", ")))
        .withColumn("allotted_cases_pct", safe_pct(F.col("allotted"), F.col("cases_added")))
        .withColumn("first_pass_approval_rate_pct", safe_pct(auth, auth + denials))
        .drop("_waiting", "allotted")
    )


def rows_of_runs(
    logs: ChangeLogs, landings: DataFrame, first_run: dt.datetime, runs: int, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """The rolling report rows that each of ``runs`` daily runs published, with ``run_at`` and ``run_date``."""
    spark, first_day = landings.sparkSession, _first_day(first_run, rules)
    stored = log_path(shared_work_dir(spark, "run-spans"), "cases")
    case_spans(logs, landings, first_run, runs, rules).write.parquet(stored)
    spans = spark.read.parquet(stored)
    measures = measures_of_runs(spans, first_day, rules)
    if not rules.require_cases:
        seen = spans.select("org_id", F.explode(F.sequence("_from", F.col("_until") - 1)).alias("run")).distinct()
        back = F.explode(F.sequence(F.lit(0), F.lit(rules.rolling_days - 1)))
        dates = seen.withColumn("_back", back).select(
            "org_id", "run", F.date_add(F.lit(first_day), F.col("run") - F.col("_back")).alias("report_date"))
        measures = dates.where(~is_weekend("report_date")).join(measures, [*KEYS, "run"], "left")
    numbers = [c for c in MEASURE_COLUMNS if c != "non_allotted_mrns"]
    return measures.fillna(0, [c for c in numbers if not c.endswith("_usd")]).select(
        "org_id",
        month_label("report_date", rules.month_suffix).alias("report_month"),
        "report_date",
        *(F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) if c.endswith("_usd") else c for c in MEASURE_COLUMNS),
        F.timestamp_micros(F.lit(_micros(first_run)) + F.col("run").cast("bigint") * MICROS_PER_DAY).alias("run_at"),
        F.date_add(F.lit(first_day), F.col("run")).alias("run_date"),
    )


def store_runs(rows: DataFrame, path: str) -> None:
    """Add runs to the history table at ``path``; a run stored before is replaced by itself."""
    rows.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date").parquet(path)


def report_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, numbered per tenant and report date, and whether it differs from the version before."""
    measures = F.struct(*MEASURE_COLUMNS)
    by_run = Window.partitionBy("org_id", "report_date").orderBy("run_at")
    before = F.lag(measures).over(by_run)
    return spark.read.parquet(path).select(
        "org_id", "report_date", "run_at", F.row_number().over(by_run).cast("bigint").alias("version"),
        (before.isNull() | ~before.eqNullSafe(measures)).alias("changed"), *MEASURE_COLUMNS,
    )
