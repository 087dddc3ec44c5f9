"""Counts that need more than 32 bits."""

import numpy as np
import pyarrow as pa

from cohortmetrics.llm import language_model


def test_totals_above_32_bits_are_exact():
    keys = np.array([5, 9], np.uint64)
    sent = language_model._packed(np.diff(keys, prepend=np.uint64(0)))
    counts = [language_model._packed(np.array(x, np.int64)) for x in ([3_000_000_000, 1], [3_000_000_001, 2**40])]
    part = pa.table({"batch": [1, 2], "range": [0, 0], "keys": pa.chunked_array([[sent, sent]], pa.binary()), "counts": pa.chunked_array([counts], pa.binary())})
    for totals in language_model._unpacked(language_model._totals(part).column("totals"), np.int64):
        assert totals.tolist() == [6_000_000_001, 2**40 + 1]
