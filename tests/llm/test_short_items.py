"""Benchmark items of a few words."""

from cohortmetrics.llm import decontamination


def test_short_items_are_found_only_as_one_unbroken_run(spark):
    # Made up for the test.
    items = [(1, "Capital of Peru? Lima"), (2, "Two plus two?\nFour"), (3, "?!")]
    docs = [(1, "Quiz: capital of Peru? Lima. Next one."), (2, "Lima is the capital of Peru"), (3, None), (4, "of Peru"),
            (5, "two plus two: FOUR; capital of Peru - Lima; two plus two four"), (6, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (5, 1), (5, 2)]
