"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads ``order_log``, ``status_log``, ``demographics_log``,
``comment_log`` and ``report_rows`` (``<folder>/<table>.parquet``), runs one
report or diagnostic with the standard run parameters below, and returns a
DataFrame.  Jobs that write tables (the report table, compacted logs) put
them in a fresh folder under the session's shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import rolling_spine
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.operators import backlog, cdc, cohort, denials, diagnostics, identity, metrics, scoring, timeline, worklist
from cohortmetrics.operators.window import logs_for_dates
from cohortmetrics.plans import export, history, publish, report, upsert
from cohortmetrics.rules import DEFAULT_RULES
from cohortmetrics.session import prepare_session, shared_work_dir
from cohortmetrics.sources.change_logs import STATUS_LOG, ChangeLogs, load_logs, log_path
from cohortmetrics.sources.report_store import read_stored_report

# Standard run parameters.  The reporting period covers the weekdays from
# START through SUMMARY_END; scheduled runs use AS_OF; the point-in-time
# replay uses REPLAY_INSTANT and ends on REPLAY_END.
START = dt.date(2025, 3, 3)
SUMMARY_END = dt.date(2025, 8, 29)
BACKFILL_END = dt.date(2025, 8, 31)
AS_OF = dt.date(2025, 9, 1)
GATE_START, GATE_END = dt.date(2025, 3, 1), dt.date(2025, 8, 31)
LOOKBACK_START, LOOKBACK_END = dt.date(2025, 6, 2), dt.date(2025, 6, 30)
REPLAY_INSTANT = dt.datetime(2025, 6, 30, 18, 30, tzinfo=dt.timezone.utc)
REPLAY_END = dt.date(2025, 6, 30)
LATE_WINDOW_DAYS = 30
FIRST_RUN, RUNS = dt.datetime(2025, 3, 3, 5, 30, tzinfo=dt.timezone.utc), 212
KNOWN_FIRST = dt.datetime(2025, 8, 25, 5, 30, tzinfo=dt.timezone.utc)
KNOWN_NEXT = dt.datetime(2025, 9, 1, 5, 30, tzinfo=dt.timezone.utc)
LEARN_BEFORE = dt.date(2025, 8, 1)
RULES = DEFAULT_RULES


def _logs(spark: SparkSession, tables_dir: str) -> ChangeLogs:
    prepare_session(spark)
    return load_logs(spark, tables_dir)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored_report(spark, log_path(tables_dir, "report_rows"))


# ------------------------------------------------------------------ current state


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order per tenant."""
    return cohort.current_orders(_logs(spark, tables_dir))


def current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw and normalized authorization status per tenant and order."""
    return cohort.current_status(_logs(spark, tables_dir))


def current_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current demographics records per tenant, by record id."""
    return cohort.current_demographics(_logs(spark, tables_dir))


def current_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments per tenant with a denial flag."""
    return cohort.current_comments(_logs(spark, tables_dir), RULES)


def status_version_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status version numbered newest first within its tenant and order."""
    log = _logs(spark, tables_dir).statuses.where(F.col("org_id").isNotNull())
    ranked = cdc.rank_versions(log, "order_id")
    return ranked.select(
        "org_id",
        "order_id",
        "source_timestamp",
        "change_sequence_number",
        "uuid",
        "change_type",
        "master_auth_status",
        "version_rank",
    )


def status_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status log compacted to one newest version per key, written as a table."""
    log = _logs(spark, tables_dir).statuses
    target = shared_work_dir(spark, "status-log-compacted")
    cdc.compact_log(log, "order_id").select(*[f.name for f in STATUS_LOG.schema.fields]).write.parquet(target)
    return spark.read.parquet(target)


def orders_across_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids live under more than one tenant."""
    return diagnostics.orders_across_tenants(_logs(spark, tables_dir))


def orphan_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live child records that point at no live order of their tenant."""
    return diagnostics.orphan_change_records(_logs(spark, tables_dir))


def change_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the logs with declared schemas, write them as typed tables, count defects."""
    logs = _logs(spark, tables_dir)
    target = shared_work_dir(spark, "typed-logs")
    typed = {}
    for name, df in logs.by_name().items():
        df.write.parquet(f"{target}/{name}")
        typed[name] = spark.read.parquet(f"{target}/{name}")
    stored = ChangeLogs(typed["order_log"], typed["status_log"], typed["demographics_log"], typed["comment_log"])
    return diagnostics.change_log_checks(stored)


def change_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records and keys per log, tenant, local day and change type."""
    return diagnostics.change_volume_by_day(_logs(spark, tables_dir), RULES)


def status_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw status label normalizes and which label set it falls in."""
    return diagnostics.status_label_sets(_logs(spark, tables_dir), RULES)


def top_status_churn_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty orders with the most status change records."""
    return diagnostics.top_status_churn_orders(_logs(spark, tables_dir), 20)


# ------------------------------------------------------------------ cohort


def creation_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows: live orders with creation date, patient, case key, status, assignment."""
    rows = cohort.creation_cohort(_logs(spark, tables_dir), RULES)
    return rows.drop("assigned_to_name")


def lookback_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows within the lookback window before the June report dates."""
    logs = logs_for_dates(_logs(spark, tables_dir), LOOKBACK_START - dt.timedelta(days=RULES.lookback_days), LOOKBACK_END)
    rows = cohort.creation_cohort(logs, RULES, with_status=False)
    return cohort.lookback_orders(rows, LOOKBACK_START, LOOKBACK_END, RULES.lookback_days)


def order_status_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live order's normalized current status."""
    return cohort.order_status(_logs(spark, tables_dir))


def first_seen_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort row flagged when its case was not seen in the previous 30 days."""
    rows = cohort.creation_cohort(_logs(spark, tables_dir), RULES, with_status=False)
    flagged = cohort.first_seen_flags(rows, RULES.lookback_days)
    return flagged.select("org_id", "order_id", "demo_id", "report_date", "case_key", "first_seen")


def denial_commented_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders with at least one live denial comment."""
    return cohort.denial_commented_orders(_logs(spark, tables_dir), RULES)


def denial_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live order flagged as a denial by status or comment."""
    return cohort.denial_flags(_logs(spark, tables_dir), RULES)


def outcome_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome class per live order with a creation instant."""
    rows = cohort.outcome_classes(_logs(spark, tables_dir), RULES)
    return rows.select("org_id", "order_id", "report_date", "auth_status", "row_type")


def regimen_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct regimen name priced by the scan rules."""
    names = _logs(spark, tables_dir).orders.select("regimen_name").distinct()
    return names.select("regimen_name", price_by_pattern("regimen_name", RULES.price_rules).alias("price"))


def cohort_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved orders with outcome class, regimen and price."""
    return cohort.cohort_value_rows(_logs(spark, tables_dir), RULES)


def demographics_fanout_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders with more than one live demographics record."""
    return diagnostics.demographics_fanout_orders(_logs(spark, tables_dir), RULES)


def outcome_overlap_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows in both a status count and the denial count, per date."""
    logs = _logs(spark, tables_dir)
    return diagnostics.outcome_overlap_by_date(cohort.creation_cohort(logs, RULES), logs, RULES)


def non_allotted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unassigned cohort row."""
    return diagnostics.non_allotted_orders(cohort.creation_cohort(_logs(spark, tables_dir), RULES))


def non_allotted_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients of unassigned cases per tenant and date."""
    rows = cohort.creation_cohort(_logs(spark, tables_dir), RULES, with_status=False)
    return diagnostics.non_allotted_patients(rows)


def denial_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each denial explained by status, comment or both."""
    logs = _logs(spark, tables_dir)
    flags = cohort.outcome_classes(logs, RULES)
    return diagnostics.denial_reasons(flags, RULES)


def cases_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, unique cases and allotted share per tenant and creation date, weekends included."""
    measures = metrics.report_measures(_logs(spark, tables_dir), RULES)
    return measures.select(
        "org_id", "report_date", "cases_added", "unique_cases_added", "allotted_cases", "allotted_cases_pct"
    )


def status_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and denial counts and first-pass rate per tenant and creation date, weekends included."""
    measures = metrics.report_measures(_logs(spark, tables_dir), RULES)
    return measures.select(
        "org_id",
        "report_date",
        "authorized_count",
        "nar_count",
        "auth_pending_count",
        "denial_count",
        "first_pass_approval_rate_pct",
    )


def orders_by_local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders per tenant and local creation date."""
    return diagnostics.orders_by_local_date(cohort.current_orders(_logs(spark, tables_dir)), RULES)


def late_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose current status arrived too late for the rolling restatement."""
    return diagnostics.late_status_changes(_logs(spark, tables_dir), LATE_WINDOW_DAYS, RULES)


def repeat_case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each case recurs per tenant."""
    rows = cohort.creation_cohort(_logs(spark, tables_dir), RULES, with_status=False)
    return diagnostics.repeat_case_summary(cohort.first_seen_flags(rows, RULES.lookback_days))


def value_by_regimen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value per tenant, month, regimen and outcome class."""
    return diagnostics.value_by_regimen(cohort.cohort_value_rows(_logs(spark, tables_dir), RULES), RULES)


def approx_unique_patients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows and estimated distinct patients per tenant and month."""
    rows = cohort.creation_cohort(_logs(spark, tables_dir), RULES, with_status=False)
    return diagnostics.approx_unique_patients_by_month(rows, RULES)


def assignee_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, decisions and hours to the first decision per assignee and month."""
    return worklist.assignee_turnaround(worklist.order_turnaround(_logs(spark, tables_dir), RULES))


def open_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still open on AS_OF; also writes how far each service date is covered."""
    progress = worklist.order_progress(_logs(spark, tables_dir), RULES).checkpoint()
    worklist.service_date_coverage(progress).write.parquet(shared_work_dir(spark, "service-date-coverage"))
    return worklist.open_order_alerts(progress, AS_OF)


def open_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecided orders per tenant at the time of each daily run, with their age and value."""
    logs = _logs(spark, tables_dir)
    day = history.first_run_after("source_timestamp", FIRST_RUN - dt.timedelta(days=1))
    known = logs.map(lambda _name, log: log.where("source_timestamp is not null").withColumn("day", day).where(F.col("day") <= RUNS))
    changes = backlog.backlog_changes(timeline.order_timeline(known, "day", RULES), RULES).checkpoint()
    return backlog.backlog_by_day(changes, metrics.report_tenants(logs), START, RUNS)


def denial_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every denied order with how it ended: overturned, disputed, replaced, lost or open."""
    return denials.denial_recovery(_logs(spark, tables_dir), RULES)


def payer_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denials per tenant and payer beside what average payers would have denied."""
    requests = spark.read.parquet(log_path(tables_dir, "request_details"))
    return denials.payer_scorecard(_logs(spark, tables_dir), requests, RULES)


# ------------------------------------------------------------------ daily measures


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine cohort measures per tenant and weekday of the reporting period."""
    return metrics.daily_summary(_logs(spark, tables_dir), START, SUMMARY_END, RULES)


def value_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denial and total scan value per tenant and weekday of the reporting period."""
    return metrics.value_by_outcome(_logs(spark, tables_dir), START, SUMMARY_END, RULES)


def report_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates of the daily, rolling and backfill runs for every tenant."""
    return report.run_date_spine(_logs(spark, tables_dir), AS_OF, START, BACKFILL_END, RULES)


def publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each tenant and calendar date would be published, and why not."""
    return report.publish_gate(_logs(spark, tables_dir), GATE_START, GATE_END, RULES)


def report_as_of_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary as the logs stood at the replay instant."""
    return report.summary_as_of(_logs(spark, tables_dir), REPLAY_INSTANT, START, REPLAY_END, RULES)


def monthly_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled daily rows rolled up per tenant and month."""
    rows = report.backfill_rows(_logs(spark, tables_dir), START, report.run_instant(), BACKFILL_END, RULES)
    return report.monthly_totals(rows)


# ------------------------------------------------------------------ publishing


def _report_table(spark: SparkSession, tables_dir: str) -> str:
    """A new report table that holds the stored rows."""
    table = shared_work_dir(spark, "report")
    upsert.seed_report_table(_stored(spark, tables_dir), table)
    return table


def _fresh(spark: SparkSession, table: str) -> DataFrame:
    rows = upsert.read_report_table(spark, table)
    return rows.where(F.col("origin") == "fresh").select(*report.PUBLISHED_COLUMNS)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every tenant's row for the weekday before AS_OF and upsert it."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_day(logs, table, AS_OF, rules=RULES)
    return _fresh(spark, table)


def rolling_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and upsert the weekdays of the last 30 days before AS_OF."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_rolling(logs, table, AS_OF, rules=RULES)
    return _fresh(spark, table)


def backfill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and upsert every weekday of the reporting period."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_range(logs, table, START, BACKFILL_END, rules=RULES)
    return _fresh(spark, table)


def report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report after merging a rolling restatement into it."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_rolling(logs, table, AS_OF, rules=RULES)
    return upsert.read_report_table(spark, table)


def report_table_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report table updated by a range, a rolling window of two tenants, a chosen date and the default date."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_range(logs, table, START, dt.date(2025, 4, 30), rules=RULES, run="backfill")
    publish.update_rolling(
        logs, table, dt.date(2025, 5, 9), days=14, tenants=["org_4q7m", "org_b21x"], rules=RULES, run="rolling")
    publish.update_day(logs, table, dt.date(2025, 5, 12), report_date=dt.date(2025, 5, 2), rules=RULES, run="date")
    publish.update_day(logs, table, dt.date(2025, 5, 12), rules=RULES, run="default")
    rows = upsert.read_report_table(spark, table).withColumn("run", F.expr("nullif(origin, 'stored')"))
    return rows.select(*upsert.MATCH_KEYS, "run", "row_number", *report.PUBLISHED_COLUMNS[3:])


def report_change_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table of KNOWN_FIRST brought up to date with what landed until KNOWN_NEXT."""
    landed = history.landed_logs(_logs(spark, tables_dir), spark.read.parquet(log_path(tables_dir, "landings")), KNOWN_NEXT)
    table = shared_work_dir(spark, "changed-report")
    known = landed.map(lambda _name, log: log.where(F.col("landed_at") <= F.lit(KNOWN_FIRST)))
    changes = landed.map(lambda _name, log: log.where(F.col("landed_at") > F.lit(KNOWN_FIRST)))
    first = report.backfill_rows(known, START, KNOWN_FIRST, SUMMARY_END, RULES)
    upsert.upsert_report(spark, table, first, shared_work_dir(spark, "report-rows"))
    publish.update_changed(landed, changes, table, KNOWN_NEXT, RULES)
    return upsert.read_report_table(spark, table).select(*report.PUBLISHED_COLUMNS)


def report_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every report row that the daily runs from March through September stored."""
    landings = spark.read.parquet(log_path(tables_dir, "landings"))
    table = shared_work_dir(spark, "report-history")
    history.store_runs(history.rows_of_runs(_logs(spark, tables_dir), landings, FIRST_RUN, RUNS, RULES), table)
    return history.report_versions(spark, table)


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the report table and export it as one CSV sheet per tenant and month."""
    logs, table = _logs(spark, tables_dir), _report_table(spark, tables_dir)
    publish.update_range(logs, table, START, BACKFILL_END, rules=RULES)
    target = shared_work_dir(spark, "report-sheets")
    export.export_report(upsert.read_report_table(spark, table), target)
    return export.read_exported(spark, target)


def stored_report_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report rows with typed dates."""
    prepare_session(spark)
    return _stored(spark, tables_dir)


def stored_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows the upsert cannot match cleanly."""
    prepare_session(spark)
    return upsert.stored_date_conflicts(_stored(spark, tables_dir), RULES.month_suffix)


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a rolling restatement would insert, update, leave or keep."""
    logs = _logs(spark, tables_dir)
    fresh = report.rolling_rows(logs, AS_OF, report.run_instant(), RULES)
    dates = rolling_spine(spark, AS_OF, RULES.rolling_days)
    return upsert.restatement_changes(fresh, _stored(spark, tables_dir), dates)



# ------------------------------------------------------------------ identities and scoring


def patient_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids linked through shared orders, grouped into components per tenant."""
    return identity.patient_link_components(_logs(spark, tables_dir))


def denial_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders, and those resolved since August, scored by their likelihood of ending in a denial."""
    requests = spark.read.parquet(log_path(tables_dir, "request_details"))
    return scoring.denial_likelihood(_logs(spark, tables_dir), requests, LEARN_BEFORE, RULES)
