"""One alert for every order that becomes a denial, raised from streams.

Two kinds of stream arrive: change records, and landings that say when each
record was delivered.  Either may come first.  Every micro-batch is stored in a
folder of its own, and the alerts of the orders that it touches are worked out
from all records known so far.  Only orders that any record calls a denial can have one,
so tables of bits keep all others, and their landings, out of every shuffle.  An alert carries the landing instant at which
its order first was a denial, so it does not depend on where batches end.  A
batch that runs again after a failure replaces its own folders.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.functions.bit_table import BitTable
from cohortmetrics.functions.labels import label_in, normalize_label, normalize_label_keep_null
from cohortmetrics.operators.changes import RECORD_KEYS, changed_orders
from cohortmetrics.operators.cohort import ORDER_KEYS
from cohortmetrics.operators.timeline import order_timeline
from cohortmetrics.rules import DEFAULT_RULES, ReportRules
from cohortmetrics.session import check_missing
from cohortmetrics.sources.change_logs import LOG_SPECS, ChangeLogs
from cohortmetrics.streaming.state import LOG_TAG, change_stream

LANDINGS = "landings"
LANDING_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("log", T.StringType()), T.StructField("landed_at", T.TimestampType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("org_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()), T.StructField("reason", T.StringType()), T.StructField("batch", T.LongType())])
LOGS = ("order_log", "status_log", "comment_log")
NOT_STORED = ("patient_id", "regimen_name", "date_of_service", "assigned_to_name", "created_at", "comment_text")


def _first_denials(logs: ChangeLogs, rules: ReportRules) -> DataFrame:
    """Every order with a landed record and its alert, NULL if it never was a denial."""
    by_status = label_in("auth_status", rules.denied)
    reason = F.when(~F.col("has_denial_comment"), "status").when(by_status, "both").otherwise("comment")
    denied = F.col("details.live") & (by_status | F.col("has_denial_comment"))
    first = order_timeline(logs, "landed_at", rules, columns=()).groupBy(*ORDER_KEYS).agg(
        F.min(F.when(denied, F.struct("landed_at", reason.alias("reason")))).alias("first"))
    return first.select(*ORDER_KEYS, F.col("first.landed_at").alias("alerted_at"), "first.reason")


def denials_by_landing(logs: ChangeLogs, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(org_id, order_id, alerted_at, reason)``: when each order first was a denial, and by what.

    All logs carry ``landed_at``.  Records that landed together count together.
    """
    return _first_denials(logs, rules).where("alerted_at is not null")


def _stored_schema(name: str) -> T.StructType:
    schema = LANDING_SCHEMA if name == LANDINGS else LOG_SPECS[name].schema
    return T.StructType([field for field in schema if field.name not in NOT_STORED])


def _store(batch: DataFrame, folder: str, batch_id: int) -> None:
    for name in (*LOGS, LANDINGS):
        rows = batch.where(F.col(LOG_TAG) == name).select(*_stored_schema(name).names)
        if name == LANDINGS:
            rows = rows.where(F.col("log").isin(*LOGS))
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{name}/batch={batch_id}")


def _union_of_keys(*keys: DataFrame) -> BitTable:
    return BitTable(reduce(DataFrame.union, keys))


def _suspects(logs: ChangeLogs, rules: ReportRules) -> BitTable:
    """Hashes of the orders and comments that any of their versions calls a denial."""
    statuses = logs.statuses.where(label_in(normalize_label("master_auth_status"), rules.denied))
    comments = logs.comments.where(label_in(normalize_label_keep_null("comment_type"), rules.denial_comment_types))
    return _union_of_keys(*(log.select(F.xxhash64(*keys).alias("key")) for log, keys in (
        (statuses, ORDER_KEYS), (comments, ORDER_KEYS), (comments, RECORD_KEYS))))


def _write_touched(spark: SparkSession, folder: str, batch_id: int, rules: ReportRules, target: str) -> None:
    """Write the alerts of the orders whose records or landings came with a batch, NULL for those that are no denial.

    A few other orders pass the tables of bits.  They come with all their records, so their alerts are right too.
    """
    def read(name: str) -> DataFrame:
        if name not in (*LOGS, LANDINGS):
            return spark.createDataFrame([], LOG_SPECS[name].schema)
        return spark.read.schema(_stored_schema(name).add("batch", T.LongType())).parquet(f"{folder}/{name}")

    uuid = F.xxhash64("uuid").alias("key")
    new = _union_of_keys(*(read(name).where(F.col("batch") == batch_id).select(uuid) for name in (*LOGS, LANDINGS)))
    logs = ChangeLogs(*map(read, LOG_SPECS))
    suspects = _suspects(logs, rules)
    logs = logs.map(lambda name, log: log.where(suspects.may_hold_hash("org_id", LOG_SPECS[name].key)).drop("batch").persist())
    try:
        changed = changed_orders(logs, logs.map(lambda _name, log: log.where(new.may_hold_hash("uuid"))))
        touched = BitTable(changed.select(F.xxhash64(*ORDER_KEYS).alias("key"))).may_hold_hash(*ORDER_KEYS)
        # A comment can move between orders, so the few suspect ones all stay.
        known = dataclasses.replace(logs, orders=logs.orders.where(touched), statuses=logs.statuses.where(touched))
        wanted = _union_of_keys(*(log.select(uuid) for log in known.by_name().values()))
        landings = read(LANDINGS).where(wanted.may_hold_hash("uuid"))

        def landed(name: str, log: DataFrame) -> DataFrame:
            first = landings.where(F.col("log") == name).groupBy("uuid").agg(F.min("landed_at").alias("landed_at"))
            return log.join(first, "uuid")

        alerts = _first_denials(known.map(landed), rules).where(touched)
        alerts.write.mode("overwrite").parquet(target)
    finally:
        logs.map(lambda _name, log: log.unpersist())


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts raised so far, one per order; the latest batch that touched an order decides."""
    try:
        stored = spark.read.schema(ALERT_SCHEMA).parquet(folder)
    except AnalysisException as error:
        check_missing(error)
        stored = spark.createDataFrame([], ALERT_SCHEMA)
    latest = stored.groupBy(*ORDER_KEYS).agg(F.max_by(F.struct("alerted_at", "reason"), "batch").alias("a"))
    return latest.select(*ORDER_KEYS, "a.alerted_at", "a.reason").where("alerted_at is not null")


def raise_denial_alerts(
    spark: SparkSession,
    landing: Mapping[str, str],
    work_dir: str,
    rules: ReportRules = DEFAULT_RULES,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all files now in the landing folders and return the alerts raised so far.

    ``landing`` names the folders of ``order_log``, ``status_log``,
    ``comment_log`` and ``landings``.  Running it again with the same
    ``work_dir`` goes on where the last run stopped.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _store(batch, f"{work_dir}/records", batch_id)
        finally:
            batch.unpersist()
        _write_touched(spark, f"{work_dir}/records", batch_id, rules, f"{work_dir}/alerts/batch={batch_id}")

    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    deliveries = spark.readStream.schema(LANDING_SCHEMA).options(**limit).parquet(landing[LANDINGS])
    records = change_stream(spark, {name: landing[name] for name in LOGS}, files_per_trigger)
    query = (
        records.unionByName(deliveries.withColumn(LOG_TAG, F.lit(LANDINGS)), allowMissingColumns=True)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_alerts(spark, f"{work_dir}/alerts")
