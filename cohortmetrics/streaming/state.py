"""Change-log streams folded into a small change log of newest versions.

Change records land as Parquet files in one folder per log.  A Structured
Streaming query reads the folders (all logs in one query, tagged by log name)
and appends the newest version of every ``(org_id, key)`` in each micro-batch,
tombstones included, to ``<state>/<log>.parquet``.  The state is itself a change
log in the usual layout, so every report and diagnostic reads it by the usual
newest-version rule.  A batch writes only its own keys.  Records that arrive
late, are replayed, or are appended twice because a batch ran again after a
failure change nothing: an older version loses, and a copy equals its original.

:func:`compact_state` writes one version per key to a new folder.  Run it from
time to time, let the streams go on from the new folder, and remove the old one.

There is no watermark: the report exists to show late changes, so no record is
dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.operators.cdc import compact_log
from cohortmetrics.session import check_missing
from cohortmetrics.sources.change_logs import LOG_SPECS, ChangeLogs, LogSpec, log_path

LOG_TAG = "_log"

BatchHook = Callable[[SparkSession, ChangeLogs, ChangeLogs, int], None]


def append_changes(changes: DataFrame, state: str, spec: LogSpec) -> None:
    """Add the newest version of each key in ``changes`` to the stored state."""
    newest = compact_log(changes.select(*spec.schema.names), spec.key)
    newest.write.mode("append").parquet(log_path(state, spec.name))


def read_state(spark: SparkSession, state: str, newest_only: bool = False) -> ChangeLogs:
    """The stored state as change logs; a log without any record yet is empty.

    ``newest_only`` promises one version per key, as :func:`compact_state` leaves them.
    """

    def read(name: str) -> DataFrame:
        schema = LOG_SPECS[name].schema
        try:
            return spark.read.schema(schema).parquet(log_path(state, name))
        except AnalysisException as error:
            check_missing(error)
            return spark.createDataFrame([], schema)

    return ChangeLogs(*map(read, ("order_log", "status_log", "demographics_log", "comment_log")), newest_only=newest_only)


def compact_state(spark: SparkSession, state: str, target: str) -> ChangeLogs:
    """Write one version per key, tombstones kept, to the new folder ``target`` and read it back."""
    for name, log in read_state(spark, state).by_name().items():
        compact_log(log, LOG_SPECS[name].key).write.parquet(log_path(target, name))
    return read_state(spark, target, newest_only=True)


def change_stream(spark: SparkSession, landing: Mapping[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """One stream over the landing folders of several logs, tagged with the log name."""
    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    out = None
    for name, folder in landing.items():
        log = spark.readStream.schema(LOG_SPECS[name].schema).options(**limit).parquet(folder).withColumn(LOG_TAG, F.lit(name))
        out = log if out is None else out.unionByName(log, allowMissingColumns=True)
    return out


def _records_of(batch: DataFrame, landing: Mapping[str, str]) -> ChangeLogs:
    """A micro-batch as change logs; a log that is not streamed has no records."""
    return ChangeLogs(*(
        batch.where(F.col(LOG_TAG) == name).select(*spec.schema.names) if name in landing
        else batch.sparkSession.createDataFrame([], spec.schema)
        for name, spec in LOG_SPECS.items()))


def run_change_streams(
    spark: SparkSession,
    landing: Mapping[str, str],
    state: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
    files_per_trigger: int | None = None,
) -> ChangeLogs:
    """Process every record now in the landing folders and return the state after them.

    ``on_batch(spark, logs, changes, batch_id)`` runs after each batch with the
    state so far and the batch's own records.  The query stops when the folders are drained; running it again with
    the same checkpoint resumes where it stopped.  ``files_per_trigger`` limits
    a batch to that many files of each log.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name in landing:
                append_changes(batch.where(F.col(LOG_TAG) == name), state, LOG_SPECS[name])
            if on_batch is not None:
                on_batch(spark, read_state(spark, state), _records_of(batch, landing), batch_id)
        finally:
            batch.unpersist()

    query = (
        change_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_state(spark, state)
