"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import cohortmetrics
from cohortmetrics.session import shared_work_dir


def send_library(spark: SparkSession) -> None:
    """Send this library to the executors, whose Python workers run parts of it; once per session."""
    if "cohortmetrics.zip" not in spark.sparkContext._python_includes:
        home = Path(cohortmetrics.__file__).parent
        # Spark hands the file out from here for as long as the session runs.
        folder = tempfile.mkdtemp(prefix="cohortmetrics-library-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/cohortmetrics", "zip", home.parent, home.name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and read it back: later steps start from files every executor can reach."""
    path = shared_work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
