"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a
DataFrame.  Intermediate tables go to the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmetrics.llm import (
    bpe, collocations, decontamination, fingerprints, language_id, language_model, line_dedup, near_duplicates,
    repeated_passages, secret_scan, source_mixing, token_counts, whitening,
)
from cohortmetrics.llm.storage import send_library, stored
from cohortmetrics.session import shared_work_dir

TOKENIZER = "word_bpe_49k.json"
MOST_TOKENS = 2048
#: Share of training tokens that each kind of document should give.
DOMAIN_WEIGHTS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    send_library(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(parts: int) -> F.Column:
    """Whether a document is held out: part 2 of ``parts`` by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur more than once."""
    return repeated_passages.remove_repeats(_documents(spark, tables_dir), keep_bytes=False)


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document, found by scanning each distinct text once with a new ledger."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = secret_scan.scan_versions(docs, shared_work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    docs = _documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, domain)`` of the labelled documents: toxic, poor or good; NULL where a label is missing."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", domain.alias("domain"))


def mixing_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without texts, with tokens, domain membership and sampling rate."""
    model = source_mixing.fit(docs, labels)
    members = stored(source_mixing.memberships(docs, model, drop_text=True), "memberships")
    return source_mixing.mix(members, model, DOMAIN_WEIGHTS, strict=False)


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies of each document give the wanted shares of good, poor and toxic text."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", "text")
    return mixing_rates(docs, labelled_domains(spark, tables_dir))


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats, and the number of lines dropped."""
    return line_dedup.drop_boilerplate(_documents(spark, tables_dir), least_pages=2, dropped="lines_dropped")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside the held-out quarter."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang", _fold(4).alias("held_out"))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model, drop_text=True)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of all but a held-out seventh of them."""
    return language_model.score(_documents(spark, tables_dir), _fold(7))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited copy, and how alike they are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return fingerprints.compare_with_edits(docs).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the first of each group is kept."""
    groups = near_duplicates.near_duplicates(_documents(spark, tables_dir), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each embedding on the eight leading components, scaled to unit variance."""
    send_library(spark)
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ids = bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), path)
    return bpe.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
