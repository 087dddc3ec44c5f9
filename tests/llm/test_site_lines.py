"""Repeated lines of small sites and of pages without lines of their own."""

import pytest

import corpus_pipeline
from cohortmetrics.llm import line_dedup


@pytest.mark.parametrize("pages", [2, 3, 4, 30])
def test_small_sites_lose_their_menu_and_keep_their_own_lines(spark, pages):
    rows = [(i, "a", f"menu\nown line {i}") for i in range(pages)] + [(pages, "b", "menu\nonly page")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {**{i: f"own line {i}" for i in range(pages)}, pages: "menu\nonly page"}


def test_a_line_on_few_pages_of_a_small_site_stays(spark):
    docs = spark.createDataFrame([(i, "a", f"{'shared' if i < 2 else 'other'} {i // 2}\nown line {i}") for i in range(10)],
                                 "doc_id bigint, source string, text string")
    assert sorted(line_dedup.drop_boilerplate(docs).collect()) == sorted(docs.collect())


def test_pages_of_repeated_lines_only_are_emptied_and_leave_the_pipeline(spark):
    rows = [(i, "a", f"menu\nown line {i}\nfooter", 0) for i in range(30)] + [(30, "a", "menu\n\nfooter", 0), (31, "a", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, n_chars bigint")
    got = {r.doc_id: (r.text.strip(), r.gone) for r in line_dedup.drop_boilerplate(docs, dropped="gone").collect()}
    assert got == {**{i: (f"own line {i}", 2) for i in range(30)}, 30: ("", 2), 31: ("", 0)}
    assert {r.doc_id for r in corpus_pipeline.own_lines(spark, docs, "").collect()} == {*range(30), 31}
