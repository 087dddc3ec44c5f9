"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables (report tables, stream state, checkpoints) place them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is unset and Spark runs in local mode does
:func:`shared_work_dir` create a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every session of this library relies on.  The session time zone is
# pinned to UTC so timestamps read and written as instants do not shift; the
# report's own zone is applied explicitly in expressions.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortmetrics") -> SparkSession:
    """A session with the library's settings; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in BASE_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cohortmetrics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def check_missing(error: AnalysisException) -> None:
    """Raise error again unless it says that a path does not exist yet."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings report jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    checkpoint_root(spark)
    return spark
