"""Domains with few tokens or with target 0."""

import numpy as np
import pytest

from cohortmetrics.llm import source_mixing

MODEL = source_mixing.DomainModel(["good", "poor", "toxic"], np.zeros((1, 3)), np.zeros(3))


def mixed(spark, rows, weights):
    members = spark.createDataFrame(rows, "tokens bigint, membership array<double>")
    return source_mixing.mix(members, MODEL, weights).collect()


def test_documents_of_an_unwanted_domain_have_rate_zero(spark):
    rows = [(100, [1.0, 0.0, 0.0])] * 95 + [(100, [0.0, 1.0, 0.0])] * 5 + [(5, [0.0, 0.1, 0.9])]
    got = mixed(spark, rows, {"good": 0.95, "poor": 0.05, "toxic": 0.0})
    assert [r.rate == 0 for r in got] == [r.membership[2] > 0.5 for r in got]


def test_a_small_target_is_met_by_its_own_measure(spark):
    rows = [(100, [1.0, 0.0, 0.0])] * 100 + [(20, [0.0, 1.0, 0.0])]
    got = mixed(spark, rows, {"good": 0.999, "poor": 0.001})
    assert sum(r.tokens * r.rate * r.membership[1] for r in got) == pytest.approx(0.001 * 10020, rel=0.02)


def test_a_target_out_of_reach_is_named(spark):
    rows = [(100, [0.6, 0.4, 0.0])] * 20
    with pytest.raises(ArithmeticError, match="shares reached"):
        mixed(spark, rows, {"good": 0.1, "poor": 0.9})
