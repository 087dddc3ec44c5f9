"""Every operator on documents with columns that carry its internal names, and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortmetrics.llm import (
    bpe, collocations, decontamination, fingerprints, language_id, language_model, line_dedup, near_duplicates, repeated_passages,
    secret_scan, token_counts,
)

NAMES = ["_site", "_kept", "_gone", "_dropped", "_repeated", "site", "page", "lines", "row", "node", "hash", "packed", "spans", "content",
         "key", "n", "value", "a", "b", "word", "part", "batch", "rank"]


def decontaminated(docs, work):
    items = docs.sparkSession.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id bigint, text string")
    return decontamination.find_leaks(docs, items)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "repeated passages": lambda docs, work: repeated_passages.remove_repeats(docs, keep_bytes=False),
    "secrets": lambda docs, work: secret_scan.scan_versions(docs, f"{work}/ledger"),
    "token counts": lambda docs, work: token_counts.count_tokens(docs, tokenizer()),
    "lines": lambda docs, work: line_dedup.drop_boilerplate(docs, dropped="lines_gone"),
    "language": lambda docs, work: language_id.identify(docs, language_id.fit(docs)),
    "scores": lambda docs, work: language_model.score(docs, F.lit(False)),
    "fingerprints": lambda docs, work: fingerprints.compare_with_edits(docs),
    "benchmarks": decontaminated,
    "near duplicates": lambda docs, work: near_duplicates.near_duplicates(docs),
    "collocations": lambda docs, work: collocations.collocations(docs, least=1),
    "encoding": lambda docs, work: bpe.encode(docs, tokenizer()),
    "pipeline lines": lambda docs, work: corpus_pipeline.own_lines(docs.sparkSession, docs.withColumn("n_chars", F.lit(1)), ""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_and_no_rows(spark, tmp_path, name):
    rows = [(i, f"menu\nown line number {i} of the page", "en", "a") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    plain = OPERATORS[name](docs, tmp_path / "plain")
    extra = OPERATORS[name](docs.select("*", *(F.lit("x").alias(c) for c in NAMES)), tmp_path / "extra")
    common = [c for c in plain.columns if c not in NAMES or c not in docs.columns and name != "lines"]
    assert plain.count() == extra.count()
    shown = [c for c in common if dict(plain.dtypes)[c] == dict(extra.dtypes)[c]]
    assert sorted(map(str, plain.select(*shown).collect())) == sorted(map(str, extra.select(*shown).collect()))
    assert OPERATORS[name](docs.limit(0), tmp_path / "none").count() == 0
