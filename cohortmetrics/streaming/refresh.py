"""Streaming jobs built on the stored change-log state.

* :func:`track_current_status` — current order statuses from the status log;
* :func:`track_live_orders_by_date` — live orders per tenant and creation date;
* :func:`track_denial_commented_orders` — orders carrying a live denial comment;
* :func:`refresh_rolling_report` — the rolling report, brought up to date after
  every micro-batch.

Each runs the change streams to the end of what has landed (and can be run
again later with the same folders to continue), then returns its result
computed from the final state, which equals the batch job over the complete
logs.  Progress is kept in ``work_dir``, and so is the state unless ``state_dir``
names another folder, such as one that ``compact_state`` wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.functions.dates import rolling_bounds
from cohortmetrics.operators import cohort, diagnostics
from cohortmetrics.operators.changes import affected_dates
from cohortmetrics.plans import report, upsert
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.sources.change_logs import ChangeLogs
from cohortmetrics.streaming.state import BatchHook, run_change_streams


def _run(
    spark: SparkSession,
    landing: Mapping[str, str],
    work_dir: str,
    state_dir: str | None,
    files_per_trigger: int | None,
    on_batch: BatchHook | None = None,
) -> ChangeLogs:
    state = state_dir or f"{work_dir}/state"
    return run_change_streams(spark, landing, state, f"{work_dir}/checkpoint", on_batch, files_per_trigger)


def track_current_status(
    spark: SparkSession,
    status_landing: str,
    work_dir: str,
    files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Live statuses after all landed status records, tombstones kept in the state."""
    logs = _run(spark, {"status_log": status_landing}, work_dir, state_dir, files_per_trigger)
    return cohort.current_status(logs)


def track_live_orders_by_date(
    spark: SparkSession,
    order_landing: str,
    work_dir: str,
    rules: ReportRules = DEFAULT_RULES,
    files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Live orders per tenant and local creation date after all landed order records.

    The state holds every order's newest version, so an order that is
    deleted or moved to another date leaves its old date.
    """
    logs = _run(spark, {"order_log": order_landing}, work_dir, state_dir, files_per_trigger)
    return diagnostics.orders_by_local_date(cohort.current_orders(logs), rules)


def track_denial_commented_orders(
    spark: SparkSession,
    order_landing: str,
    comment_landing: str,
    work_dir: str,
    rules: ReportRules = DEFAULT_RULES,
    files_per_trigger: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Live orders with a live denial comment after all landed order and comment records."""
    landing = {"order_log": order_landing, "comment_log": comment_landing}
    logs = _run(spark, landing, work_dir, state_dir, files_per_trigger)
    return cohort.denial_commented_orders(logs, rules)


def refresh_rolling_report(
    spark: SparkSession,
    landing: Mapping[str, str],
    report_table: str,
    work_dir: str,
    as_of: dt.date,
    rules: ReportRules = DEFAULT_RULES,
    days: int | None = None,
    files_per_trigger: int | None = None,
    state_dir: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Keep the rolling report current: after every micro-batch, recompute what it can alter.

    The first batch restates all rolling dates; later ones only the tenants and
    dates that their records can reach (see :mod:`cohortmetrics.operators.changes`).
    ``as_of`` and ``days`` are fixed for the whole run.  The report table must
    exist (see :func:`cohortmetrics.plans.upsert.seed_report_table`).  Its
    content when the refresh first starts is kept in ``work_dir`` as the base
    of the rolling dates, so their final rows do not depend on batch
    boundaries: a date that had cases only in an intermediate state gets its
    base row back.  Rows of all other dates stay as other runs left them.
    ``after_batch(batch_id)`` is called after each batch's upsert, before the
    batch is recorded as done; an exception raised there stops the stream, and
    the next run processes that batch again.  Returns the rows that the refresh
    has written for the rolling dates; a month that lost its last case has none.
    """
    base = f"{work_dir}/base"
    upsert.snapshot_table(spark, report_table, base)
    bounds = rolling_bounds(as_of, rules.rolling_days if days is None else days)
    origin = F.lit(f"refresh {work_dir}")

    def publish(session: SparkSession, logs: ChangeLogs, changes: ChangeLogs, batch_id: int) -> None:
        staging = f"{work_dir}/staging/batch={batch_id}"
        if bounds is not None:
            run_at, only = report.run_instant(), None
            if batch_id == 0:
                rows = report.rolling_rows(logs, as_of, run_at, rules, days)
            else:
                reached = affected_dates(logs, changes, rules, *bounds)
                reached.write.mode("overwrite").parquet(f"{staging}/dates")
                only = session.read.schema(reached.schema).parquet(f"{staging}/dates")
                rows = report.rows_of_dates(logs, only, run_at, rules)
            upsert.restate_dates(session, base, report_table, rows.withColumn("origin", origin), staging, *bounds, only)
        if after_batch is not None:
            after_batch(batch_id)

    _run(spark, landing, work_dir, state_dir, files_per_trigger, publish)
    table = upsert.read_report_table(spark, report_table)
    own = F.col("origin") == origin
    if bounds is not None:
        own = own & F.col("report_date").between(*map(F.lit, bounds))
    return table.where(own).select(*report.PUBLISHED_COLUMNS)
