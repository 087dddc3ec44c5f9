"""Typed readers: schema checks, extra columns, and the patient-count estimate's bounds."""

import pytest
from pyspark.sql import functions as F

from cohortmetrics.operators.cohort import creation_cohort
from cohortmetrics.operators.diagnostics import approx_unique_patients_by_month
from cohortmetrics.functions.dates import month_label
from cohortmetrics.sources import load_logs
from cohortmetrics.sources.change_logs import COMMENT_LOG, STATUS_LOG, SchemaMismatch, check_schema


def test_missing_or_mistyped_columns_fail(spark, small_tables_dir):
    status = spark.read.parquet(f"{small_tables_dir}/status_log.parquet")
    with pytest.raises(SchemaMismatch, match="missing column uuid"):
        check_schema(status.drop("uuid"), STATUS_LOG)
    with pytest.raises(SchemaMismatch, match="change_sequence_number is string"):
        check_schema(status.withColumn("change_sequence_number", F.col("change_sequence_number").cast("string")), STATUS_LOG)


def test_extra_columns_pass_through(spark, small_tables_dir):
    comments = spark.read.parquet(f"{small_tables_dir}/comment_log.parquet").withColumn("extra", F.lit(1))
    checked = check_schema(comments, COMMENT_LOG)
    assert "extra" in checked.columns and "comment_text" in checked.columns
    assert "comment_text" in check_schema(comments.drop("comment_text"), COMMENT_LOG).columns


def test_patient_estimate_within_bounds(spark, tables_dir):
    rows = creation_cohort(load_logs(spark, tables_dir), with_status=False)
    est = approx_unique_patients_by_month(rows)
    exact = (
        rows.withColumn("report_month", month_label("report_date"))
        .groupBy("org_id", "report_month")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("mrn").alias("exact"))
    )
    checked = est.join(exact, ["org_id", "report_month"]).collect()
    assert checked
    for r in checked:
        assert r.rows == r.n
        if r.exact < 100:
            assert r.patients_estimate == r.exact
        else:
            assert abs(r.patients_estimate - r.exact) <= 0.05 * r.exact
