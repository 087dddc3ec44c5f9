"""Sources: typed change-log readers and the stored report reader."""

from cohortmetrics.sources.change_logs import (
    COMMENT_LOG,
    DEMOGRAPHICS_LOG,
    LOG_SPECS,
    ORDER_LOG,
    STATUS_LOG,
    ChangeLogs,
    LogSpec,
    SchemaMismatch,
    load_logs,
    read_change_log,
)
from cohortmetrics.sources.report_store import normalize_stored_date, read_stored_report

__all__ = [
    "COMMENT_LOG",
    "DEMOGRAPHICS_LOG",
    "LOG_SPECS",
    "ORDER_LOG",
    "STATUS_LOG",
    "ChangeLogs",
    "LogSpec",
    "SchemaMismatch",
    "load_logs",
    "normalize_stored_date",
    "read_change_log",
    "read_stored_report",
]
