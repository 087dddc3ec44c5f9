"""Reference SQL (DuckDB dialect) stating what each job returns.

The SQL files in ``sql/`` are independent restatements of the jobs in
:mod:`cohortmetrics.plans.jobs`, written against the raw tables registered
as views under their own names.  They share one prelude that rebuilds the
current state of the logs, so each file holds only what is specific to its
query.  Tests run them in DuckDB and compare the results with Spark's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_current_views.sql"

# Jobs whose result carries the run's own instant (last_updated); their SQL
# states every other column.
RUN_STAMPED = ("daily_report", "rolling_restatement", "backfill_report", "report_upsert", "report_table_runs")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))


VIEWS_MARK = "{current_views}"


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for the job ``name``.

    A file normally continues the prelude's WITH list.  A file that must
    change the inputs first (for example, cut the logs at an instant) starts
    its own WITH list and marks with ``{current_views}`` where the prelude's
    views follow.
    """
    body = (SQL_DIR / f"{name}.sql").read_text()
    prelude = (SQL_DIR / PRELUDE).read_text()
    if VIEWS_MARK in body:
        views = prelude[prelude.index("WITH") + len("WITH"):]
        return body.replace(VIEWS_MARK, "," + views)
    if not body.lstrip().startswith(","):
        body = "\n" + body
    return prelude + body
