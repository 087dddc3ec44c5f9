"""Exporting the report as the monthly sheets people read.

Each tenant and month becomes one CSV folder with a header row and the 13
report columns in their fixed order.  Dates are ``YYYY-MM-DD``, a NULL
patient list is written as an empty cell, and ``Last Updated`` is the
ISO-8601 UTC instant of the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.sources.report_store import normalize_stored_date, parse_instant

# Sheet column headers in their fixed order: report date, the eleven
# measures, last update.
SHEET_HEADERS = (
    ("report_date", "Report Date"),
    ("cases_added", "Cases Added"),
    ("unique_cases_added", "Unique Cases Added"),
    ("allotted_cases_pct", "Allotted Cases %"),
    ("non_allotted_mrns", "Non-Allotted MRNs"),
    ("authorized_count", "Authorized"),
    ("nar_count", "NAR"),
    ("auth_pending_count", "Auth Pending"),
    ("denial_count", "Denials"),
    ("first_pass_approval_rate_pct", "First Pass Approval %"),
    ("denial_value_usd", "Denial Value ($)"),
    ("total_scans_value_usd", "Total Scan Value ($)"),
    ("last_updated", "Last Updated"),
)


def sheet_layout(rows: DataFrame, headers=SHEET_HEADERS) -> DataFrame:
    """The report rows as labelled text cells, keeping tenant and month for routing."""
    cells = []
    for name, label in headers:
        c = F.col(name)
        if name == "report_date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif name == "last_updated":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        elif name == "non_allotted_mrns":
            c = F.coalesce(c, F.lit(""))
        cells.append(c.cast("string").alias(label))
    return rows.select("org_id", "report_month", *cells)


#: Patient ids that differ in outer spaces are different patients.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_report(rows: DataFrame, path: str, headers=SHEET_HEADERS) -> None:
    """Write one CSV sheet per tenant and month under ``path``, rows in date order."""
    date_label = headers[0][1]
    (
        sheet_layout(rows, headers)
        .repartition("org_id", "report_month")
        .sortWithinPartitions(date_label)
        .write.mode("overwrite")
        .option("header", True)
        .options(**KEEP_SPACES)
        .partitionBy("org_id", "report_month")
        .csv(path)
    )


def read_exported(spark: SparkSession, path: str, headers=SHEET_HEADERS) -> DataFrame:
    """Read exported sheets back as text cells, tenant and month included (no type inference)."""
    columns = [*(label for _, label in headers), "org_id", "report_month"]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.option("header", True).options(**KEEP_SPACES).schema(schema).csv(path)


def read_exported_report(spark: SparkSession, path: str, headers=SHEET_HEADERS) -> DataFrame:
    """Exported sheets as typed report rows; date cells go through the stored-date rules.

    Unreadable date cells give a NULL ``report_date`` and the row is kept, as
    for rows read from the spreadsheet itself.
    """
    cells = read_exported(spark, path, headers)
    label = dict(headers)
    money = ("denial_value_usd", "total_scans_value_usd")
    counts = ("cases_added", "unique_cases_added", "authorized_count", "nar_count", "auth_pending_count", "denial_count")
    cols = [
        F.col("org_id").cast("string"),
        F.col("report_month").cast("string"),
        normalize_stored_date(F.lit(None).cast("double"), F.col(label["report_date"])).alias("report_date"),
    ]
    for name, _ in headers[1:-1]:
        c = F.col(label[name])
        if name in counts:
            c = c.try_cast("bigint")
        elif name in money:
            c = c.try_cast("decimal(18,2)")
        elif name.endswith("_pct"):
            c = c.try_cast("double")
        else:
            c = F.when(c != "", c)
        cols.append(c.alias(name))
    cols.append(parse_instant(F.col(label["last_updated"])).alias("last_updated"))
    return cells.select(*cols)
