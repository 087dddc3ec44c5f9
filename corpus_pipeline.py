"""From raw documents to a training mix, in five stages.

Each stage reads what its predecessor kept, as Parquet files in the folder
named by ``spark.checkpoint.dir``.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.llm import decontamination, language_id, line_dedup, near_duplicates
from cohortmetrics.llm.jobs import labelled_domains, mixing_rates
from cohortmetrics.llm.storage import send_library, stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or of unclear language go."""
    send_library(spark)
    model = language_id.fit(docs)
    if not model.labels:
        return docs
    return language_id.identify(docs, model).where("accepted").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; those with nothing else go."""
    dropped = max(docs.columns, key=len) + "_dropped"  # a name that no column has
    clean = line_dedup.drop_boilerplate(docs, dropped=dropped)
    clean = clean.where((F.col(dropped) == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    send_library(spark)
    copies = near_duplicates.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    send_library(spark)
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents to train on with the number of copies of each; documents of unwanted kinds go."""
    send_library(spark)
    return mixing_rates(docs, labelled_domains(spark, tables_dir)).where("rate > 0")


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near duplicates", distinct_documents),
    ("benchmarks", unseen_benchmarks),
    ("mix", training_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
