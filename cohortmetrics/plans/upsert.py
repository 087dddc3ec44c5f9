"""The stored report table: seeding, upserting and comparing against fresh rows.

The table is Parquet partitioned by ``org_id`` and ``report_month``.  An
upsert rewrites only the months that receive updates, with dynamic partition
overwrite: rows of those months whose ``(org_id, report_month, report_date)``
is not updated are carried forward, other months are not touched.  The fresh
rows are computed once into a staging folder; the merged months are written
to Spark's own staging area and replace the old months only at job commit,
so a task retried after a lost executor re-reads unchanged files.  A skipped
date is never deleted.  A single writer per table is assumed; replacing
several months at commit is not atomic across months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cohortmetrics.functions.dates import is_weekend, month_label
from cohortmetrics.functions.measures import MONEY
from cohortmetrics.session import check_missing, checkpoint_root
from cohortmetrics.sources.report_store import MEASURE_COLUMNS, parse_instant

PARTITION_COLUMNS = ["org_id", "report_month"]
MATCH_KEYS = ["org_id", "report_month", "report_date"]

REPORT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("cases_added", T.LongType()),
        T.StructField("unique_cases_added", T.LongType()),
        T.StructField("allotted_cases_pct", T.DoubleType()),
        T.StructField("non_allotted_mrns", T.StringType()),
        T.StructField("authorized_count", T.LongType()),
        T.StructField("nar_count", T.LongType()),
        T.StructField("auth_pending_count", T.LongType()),
        T.StructField("denial_count", T.LongType()),
        T.StructField("first_pass_approval_rate_pct", T.DoubleType()),
        T.StructField("denial_value_usd", T.DecimalType(18, 2)),
        T.StructField("total_scans_value_usd", T.DecimalType(18, 2)),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("org_id", T.StringType()),
        T.StructField("report_month", T.StringType()),
    ]
)
#: Origin of the one row that stands for a month whose last row went; readers leave it out.
EMPTY_MONTH = "empty month"
TABLE_COLUMNS = ["org_id", "report_month"] + [f.name for f in REPORT_TABLE_SCHEMA.fields[:-2]]


def _table_layout(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_TABLE_SCHEMA.fields])


def stored_as_table_rows(stored: DataFrame) -> DataFrame:
    """Rows from the stored report reader in table layout, marked as stored."""
    return _table_layout(
        stored.withColumn("origin", F.lit("stored")).withColumn("last_updated", parse_instant(F.col("last_updated")))
    )


def fresh_as_table_rows(rows: DataFrame) -> DataFrame:
    """Freshly published rows in table layout; ``origin`` names the run, if known, or says that they are fresh."""
    origin = F.col("origin") if "origin" in rows.columns else F.lit("fresh")
    return _table_layout(rows.withColumn("origin", origin).withColumn("row_number", F.lit(None)))


def read_report_table(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The report table with its declared types (partition values are not inferred).

    ``months`` limits the read to those ``report_month`` partitions, which
    Spark prunes at file listing.
    """
    table = spark.read.schema(REPORT_TABLE_SCHEMA).parquet(path).select(*TABLE_COLUMNS)
    table = table.where(~F.col("origin").eqNullSafe(F.lit(EMPTY_MONTH)))
    return table if months is None else table.where(F.col("report_month").isin(list(months)))


def write_report_table(rows: DataFrame, path: str) -> None:
    """Replace the months present in ``rows``; other months stay as they are."""
    (
        _table_layout(rows)
        .repartition(*PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def seed_report_table(stored: DataFrame, path: str) -> None:
    """Create the report table from the stored report rows."""
    write_report_table(stored_as_table_rows(stored), path)


def merge_report_rows(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of the months touched by ``fresh`` after replacing matching dates.

    Every fresh row, plus every existing row of a touched month whose
    ``(org_id, report_month, report_date)`` has no fresh row; all stored copies
    of a replaced date go, rows with a NULL date stay.
    """
    fresh = fresh_as_table_rows(fresh)
    touched = fresh.select(*PARTITION_COLUMNS).distinct()
    carried = existing.join(touched, PARTITION_COLUMNS, "left_semi").join(
        fresh.select(*MATCH_KEYS), MATCH_KEYS, "left_anti"
    )
    return _table_layout(carried).unionByName(fresh)


def stage_fresh(spark: SparkSession, fresh: DataFrame, staging: str) -> DataFrame:
    """Compute the fresh rows once and read them back from ``staging``.

    The merge uses the fresh rows three times (touched months, replaced keys,
    new rows); staging them keeps the report computation from running three
    times.  Fresh rows are one per tenant and date, so the copy is small.
    """
    rows = fresh_as_table_rows(fresh)
    rows.write.mode("overwrite").parquet(staging)
    return spark.read.schema(rows.schema).parquet(staging)


def upsert_report(spark: SparkSession, path: str, fresh: DataFrame, staging: str) -> None:
    """Merge ``fresh`` rows into the table at ``path``, made if missing; reads and writes only their months."""
    staged = stage_fresh(spark, fresh, f"{staging}/fresh")
    months = [r[0] for r in staged.select("report_month").distinct().collect()]
    try:
        existing = read_report_table(spark, path, months)
    except AnalysisException as error:
        check_missing(error)
        existing = spark.createDataFrame([], REPORT_TABLE_SCHEMA)
    write_report_table(merge_report_rows(existing, staged), path)


def new_or_changed(spark: SparkSession, path: str, fresh: DataFrame) -> DataFrame:
    """The ``fresh`` rows that the table at ``path`` lacks or holds with another value in any measure."""
    stored = read_report_table(spark, path).select(*MATCH_KEYS, *MEASURE_COLUMNS)
    return fresh.join(stored, [fresh[c].eqNullSafe(stored[c]) for c in (*MATCH_KEYS, *MEASURE_COLUMNS)], "left_anti")


def restate_dates(
    spark: SparkSession, base: str, path: str, fresh: DataFrame, staging: str, first: dt.date, last: dt.date,
    only: DataFrame | None = None,
) -> None:
    """Set the dates ``first`` to ``last`` of the table at ``path`` to their ``base`` rows with ``fresh`` ones upserted.

    Used when the same dates are restated again and again (a streaming
    refresh).  Within the dates every restatement starts from the same base, so
    a date that had cases only in an intermediate state gets its base row back,
    or none.  ``only`` limits this to its ``(org_id, report_date)``.  Other
    rows stay as they are now, whoever wrote them, and files are read and
    written only for the months and tenants of the restated dates.
    """
    staged = stage_fresh(spark, fresh, f"{staging}/fresh")
    months = sorted({f"{first + dt.timedelta(days=n):%Y-%m}" for n in range((last - first).days + 1)})
    in_months = F.substring("report_month", 1, 7).isin(months)
    now, before = (read_report_table(spark, p).where(in_months) for p in (path, base))
    inside = F.coalesce(F.col("report_date").between(F.lit(first), F.lit(last)), F.lit(False))
    if only is not None:
        tenants = only.select("org_id").distinct()
        pairs = only.select("org_id", "report_date", F.lit(True).alias("_restated"))
        now, before = (rows.join(tenants, "org_id", "left_semi").join(pairs, ["org_id", "report_date"], "left") for rows in (now, before))
        inside = inside & F.coalesce("_restated", F.lit(False))
    kept = _table_layout(now.where(~inside)).unionByName(_table_layout(before.where(inside)))
    rows = kept.join(staged.select(*MATCH_KEYS), MATCH_KEYS, "left_anti").select(*staged.columns).unionByName(staged)
    emptied = now.select(*PARTITION_COLUMNS).distinct().join(rows.select(*PARTITION_COLUMNS), PARTITION_COLUMNS, "left_anti")
    marks = emptied.select(*(
        F.lit(EMPTY_MONTH if f.name == "origin" else None).cast(f.dataType).alias(f.name)
        for f in REPORT_TABLE_SCHEMA.fields[:-2]), *PARTITION_COLUMNS)
    write_report_table(rows.unionByName(marks), path)


def snapshot_table(spark: SparkSession, path: str, target: str) -> None:
    """Copy the report table at ``path`` to ``target`` unless a finished copy exists.

    The mark beside the copy is written last; a copy without it is made anew.
    """
    mark = f"{target}-finished"
    try:
        spark.read.schema("finished boolean").parquet(mark)
    except AnalysisException as error:
        check_missing(error)
        read_report_table(spark, path).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)
        spark.range(1).selectExpr("true AS finished").write.parquet(mark)


def stored_date_conflicts(stored: DataFrame, suffix: str = "summary") -> DataFrame:
    """Stored rows the upsert cannot match cleanly, one row per row and problem.

    Problems: ``unreadable_date``, ``duplicate_date`` (another row of the same
    tenant and month has the date), ``wrong_month`` and ``weekend``.
    """
    copies = stored.where(F.col("report_date").isNotNull()).groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    rows = stored.join(copies, MATCH_KEYS, "left")
    d = F.col("report_date")
    problems = F.array(
        F.when(d.isNull(), F.lit("unreadable_date")),
        F.when(F.col("_copies") > 1, F.lit("duplicate_date")),
        F.when(d.isNotNull() & (month_label(d, suffix) != F.col("report_month")), F.lit("wrong_month")),
        F.when(d.isNotNull() & is_weekend(d), F.lit("weekend")),
    )
    exploded = rows.select(
        "org_id", "report_month", "row_number", "report_date", F.explode(problems).alias("problem")
    )
    return exploded.where(F.col("problem").isNotNull())


def _same(a: str) -> F.Column:
    """Stored and fresh value of a measure agree (NULL list equal to '', numbers by value)."""
    s, f = F.col("s_" + a), F.col("f_" + a)
    if a == "non_allotted_mrns":
        return F.coalesce(s, F.lit("")) == F.coalesce(f, F.lit(""))
    if a.endswith("_usd"):
        return s.cast(MONEY).eqNullSafe(f.cast(MONEY))
    return s.cast("double").eqNullSafe(f.cast("double"))


def restatement_changes(fresh: DataFrame, stored: DataFrame, dates: DataFrame) -> DataFrame:
    """Classify each tenant and rolling date as insert, update, same or kept.

    ``stored`` rows are limited to the rolling ``dates``; every stored copy is
    compared with the fresh row in all eleven measures.  The fresh rows (one
    per tenant and date) are used twice, so they are checkpointed once.
    """
    keys = ["org_id", "report_date"]
    checkpoint_root(fresh.sparkSession)
    fresh = fresh.checkpoint()
    s = stored.join(F.broadcast(dates), ["report_date"], "left_semi").select(
        *keys, *[F.col(c).alias("s_" + c) for c in MEASURE_COLUMNS]
    )
    f = fresh.select(*keys, *[F.col(c).alias("f_" + c) for c in MEASURE_COLUMNS])
    compared = s.join(f, keys, "left")
    equal = F.lit(True)
    for c in MEASURE_COLUMNS:
        equal = equal & F.coalesce(_same(c), F.lit(False))
    stored_side = compared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_copies"),
        F.max("s_cases_added").alias("stored_cases_added"),
        F.bool_and(equal).alias("_all_same"),
    )
    fresh_side = fresh.select(*keys, F.col("cases_added").alias("fresh_cases_added"), F.lit(True).alias("_fresh"))
    both = stored_side.join(fresh_side, keys, "full")
    action = (
        F.when(F.col("_fresh").isNull(), F.lit("kept"))
        .when(F.col("stored_copies").isNull(), F.lit("insert"))
        .when(F.col("_all_same"), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return both.select(
        *keys,
        action.alias("action"),
        F.coalesce(F.col("stored_copies"), F.lit(0)).cast("bigint").alias("stored_copies"),
        F.col("stored_cases_added").cast("bigint"),
        F.col("fresh_cases_added").cast("bigint"),
    )
