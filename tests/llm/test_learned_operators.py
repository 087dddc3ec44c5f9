"""Operators that learn or filter, on planted cases and held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmetrics.llm import decontamination, jobs, language_id, line_dedup, source_mixing


def test_language_is_right_on_held_out_documents(spark, tables_dir):
    got = jobs.document_languages(spark, tables_dir).where("held_out")
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    assert got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(odd_docs):
    counted = [language_id.subword_counts(text) for text in ("the cat sat", "le chat est")]
    model = language_id.train([counted[0]] * 3 + [counted[1]] * 3, ["en"] * 3 + ["fr"] * 3)
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, model).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[3] != "und"


def test_site_lines_go_and_other_lines_stay(spark):
    rows = [(i, "a", f"menu\nown line {i}") for i in range(20)] + [(20, "b", "menu\nrare"), (21, None, None), (22, "a", "menu")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, ratio=0.5).collect()}
    assert got == {**{i: f"own line {i}" for i in range(20)}, 20: "menu\nrare", 21: None, 22: ""}


def test_leaks_are_found_in_any_passage(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"t{k}" for k in rng.integers(0, 3000, n))
    items = [(k, text(20) + ". " + text(6)) for k in range(60)] + [(60, None), (61, "t1 t2")]
    docs = [(k, f"{text(500)} {items[k][1].upper()} {text(90)}" if k % 2 else text(600)) for k in range(40)] + [(40, None), (41, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(1, 40, 2)]


def test_mix_meets_its_targets(spark, tables_dir):
    rates = jobs.document_mixing_rates(spark, tables_dir)
    sums = rates.select(F.sum("tokens"), *(F.sum(F.col("tokens") * F.col("rate") * F.col("membership")[k]) for k in range(3))).first()
    assert [x / sums[0] for x in sums[1:]] == pytest.approx([0.95, 0.05, 0.0], abs=0.01)
    assert rates.where("rate < 0").count() == 0


def test_mix_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, domain string")
    assert jobs.mixing_rates(docs, labels).count() == 0
    assert source_mixing.fit(docs, labels).domains == [source_mixing.UNLABELLED]
