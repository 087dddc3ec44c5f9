"""Reading the stored monthly report, whose date cells are untyped.

Stored rows come from spreadsheet tabs: one row per sheet row, the date cell
either a spreadsheet serial number or text.  :func:`normalize_stored_date`
turns such a cell into a date or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.functions.labels import trim_unicode
from cohortmetrics.functions.measures import MONEY

# Spreadsheet serial day 0 and the open interval of serials read as dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN, SERIAL_MAX = 30000, 60000

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

MEASURE_COLUMNS = (
    "cases_added",
    "unique_cases_added",
    "allotted_cases_pct",
    "non_allotted_mrns",
    "authorized_count",
    "nar_count",
    "auth_pending_count",
    "denial_count",
    "first_pass_approval_rate_pct",
    "denial_value_usd",
    "total_scans_value_usd",
)


def serial_to_date(number: Column) -> Column:
    """Serial strictly between 30000 and 60000, floored, counted from 1899-12-30."""
    ok = (number > SERIAL_MIN) & (number < SERIAL_MAX)
    return F.when(ok, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(number).cast("int")))


def text_to_date(text: Column) -> Column:
    """Trimmed ``YYYY-MM-DD`` or month-first ``M/D/YYYY`` that is a real date, else NULL."""
    t = trim_unicode(text)
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy"))
    )


def normalize_stored_date(number: Column | str, text: Column | str) -> Column:
    """A stored date cell: the number when present, otherwise the text."""
    n = F.col(number) if isinstance(number, str) else number
    t = F.col(text) if isinstance(text, str) else text
    return F.when(n.isNotNull(), serial_to_date(n)).otherwise(text_to_date(t))


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text (e.g. ``2025-03-25T05:53:39.071Z``) as a timestamp; junk is NULL."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"))


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """Stored report rows with a typed ``report_date``; rows with unreadable dates stay."""
    raw = spark.read.parquet(path)
    return raw.select(
        "org_id",
        F.col("sheet_tab").alias("report_month"),
        "row_number",
        normalize_stored_date("report_date_number", "report_date_text").alias("report_date"),
        F.col("cases_added").cast("bigint"),
        F.col("unique_cases_added").cast("bigint"),
        F.col("allotted_cases_pct").cast("double"),
        "non_allotted_mrns",
        F.col("authorized_count").cast("bigint"),
        F.col("nar_count").cast("bigint"),
        F.col("auth_pending_count").cast("bigint"),
        F.col("denial_count").cast("bigint"),
        F.col("first_pass_approval_rate_pct").cast("double"),
        F.col("denial_value_usd").cast(MONEY),
        F.col("total_scans_value_usd").cast(MONEY),
        F.col("last_updated").cast("string"),
    )
