"""Whitened coordinates against a full eigendecomposition, with odd vectors among the rows."""

import numpy as np
import pytest

from cohortmetrics.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, component string"


def test_whitened_coordinates_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 5
    odd = [None, [], [1.0], [None] + [0.5] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(0, data[0].tolist(), None)] + [(900 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()

    x = np.floor(1024 * np.vstack([data, data[:1]])).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x[:-1])}
    assert (found.deviation == found.vec_id.map(deviation)).all()
    for k in range(8):
        own = found[found.component == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        expected = centred[:-1] @ axes[:, k] / np.sqrt(values[k])
        assert np.abs(np.abs(own.whitened) - np.abs(expected)).max() < 1e-8
        assert abs(np.dot(own.whitened, expected)) == pytest.approx(np.dot(expected, expected))
        assert own.explained.iloc[0] == pytest.approx(values[k] * n / (centred**2).sum())


def test_leading_pairs_of_a_large_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    values = np.concatenate([[9, 9, 8.999, 7, 6.5, 6, 5.9, 5.8], np.linspace(5.5, 0, 392)])
    matrix = (turn * values) @ turn.T
    found, axes = whitening.leading_pairs(lambda x: matrix @ x, 400, 8)
    assert np.abs(found - values[:8]).max() < 1e-11
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11 and np.abs(axes.T @ axes - np.eye(8)).max() < 1e-12


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, SCHEMA)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0], None) for i in range(4)], SCHEMA)
    assert [r.component for r in whitening.whiten(line).collect()] == [1] * 4
