"""Samples of very common labels."""

from pyspark.sql import functions as F

from cohortmetrics.llm.labelled import labelled_sample


def test_a_label_with_very_many_rows_still_gives_a_sample(spark):
    rows = spark.range(30_000_000).select("id", F.when(F.col("id") < 5, "rare").otherwise("common").alias("label"))
    sample, rates = labelled_sample(rows, "id", "label", 20)
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    assert rates["common"] < 1e-6 and rates["rare"] == 1
    assert sizes["rare"] == 5 and 5 < sizes["common"] < 50
