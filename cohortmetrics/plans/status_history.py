"""A stored history of order statuses that late change records correct.

The table keeps, for every order and instant, the version that counts there,
partitioned by the month of the instant.  A late record can split a stretch of
one status only where the versions inside it are still known, so the stretches
are formed when the history is read.  Merging rewrites the months that the
records fall into and no others; merging the same records again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.operators.cdc import newest_versions
from cohortmetrics.operators.timeline import INSTANT_KEYS, status_instants, status_stretches
from cohortmetrics.session import check_missing, shared_work_dir

MONTH = "month"
TABLE_SCHEMA = T.StructType([
    T.StructField("org_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("source_timestamp", T.TimestampType()),
    T.StructField("change_sequence_number", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("auth_status", T.StringType()),
    T.StructField(MONTH, T.StringType()),
])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(TABLE_SCHEMA).parquet(path)
    except AnalysisException as error:
        check_missing(error)
        return spark.createDataFrame([], TABLE_SCHEMA)


def merge_statuses(changes: DataFrame, path: str) -> None:
    """Merge status change records into the history at ``path``, made if missing; one writer at a time."""
    spark = changes.sparkSession
    staging = shared_work_dir(spark, "status-instants")
    status_instants(changes).withColumn(MONTH, F.date_format("source_timestamp", "yyyy-MM")).write.parquet(staging)
    new = spark.read.schema(TABLE_SCHEMA).parquet(staging)
    months = [row[MONTH] for row in new.select(MONTH).distinct().collect()]  # calendar months, so few
    if not months:
        return
    merged = newest_versions(_stored(spark, path).where(F.col(MONTH).isin(months)).unionByName(new), INSTANT_KEYS)
    merged.repartitionByRange(MONTH, *INSTANT_KEYS).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    """``(org_id, order_id, auth_status, valid_from, valid_to)``: which status each order held from when to when."""
    return status_stretches(_stored(spark, path))
