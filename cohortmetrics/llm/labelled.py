"""Bounded samples of labelled rows, for classifiers that are fitted on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.texts import byte_slices


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> tuple[DataFrame, dict[str, float]]:
    """About ``per_label`` rows of each label (all, where there are fewer), and the share kept of each label.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    rates = {name: min(1.0, per_label / n) for name, n in sizes.items()}
    chosen = F.lit(False)
    for name, rate in rates.items():
        last = min(int(rate * 2**64), 2**64 - 1) - 2**63
        chosen = chosen | ((F.col(label) == name) & (F.xxhash64(F.lit(17), key) <= F.lit(last).cast("long")))
    return rows.where(chosen), rates


def collected_features(
    sample: DataFrame, key: str, text: str, label: str, features: Callable[[str], np.ndarray]
) -> tuple[list[np.ndarray], list[str]]:
    """Features and labels of the rows of a sample, in the order of ``key``.

    ``features`` turns a text (null: empty) into 32-bit numbers where the text lies.  It should return a
    bounded number of them, since whole texts may be too long for the driver.
    """
    schema = T.StructType([T.StructField("key", sample.schema[key].dataType), T.StructField("label", T.StringType()),
                           T.StructField("features", T.BinaryType())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text):
            found = [features(x.as_py() or "").astype(np.uint32).tobytes() for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(label), pa.array(found, pa.binary())], schema.names)

    rows = sample.select(key, text, label).mapInArrow(describe, schema).collect()
    rows.sort(key=lambda r: (r.key is None, r.key, r.features, r.label))
    return [np.frombuffer(r.features, np.uint32) for r in rows], [r.label for r in rows]
