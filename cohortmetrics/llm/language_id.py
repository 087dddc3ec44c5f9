"""Language identification with hashed subword embeddings and calibrated rejection.

A text is the average of the embeddings of its subwords (runs of three and
four bytes inside or at the edge of words, hashed to a fixed number of rows).
A linear softmax over that average gives the languages.  Both are trained by
stochastic gradient descent on a bounded sample of labelled texts.  A part of
the sample is set aside to calibrate the probabilities by a temperature and
to find the score below which predictions are rejected.

Null texts and texts without a letter get ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortmetrics.llm.labelled import collected_features, labelled_sample
from cohortmetrics.llm.texts import TO_LOWER, byte_slices, utf8

UNDETERMINED = "und"
ROW_BITS = 16
SUBWORDS = ((3, 0x9E3779B1), (4, 0x85EBCA6B))

_PLAIN = TO_LOWER.copy()
_PLAIN[:128][~np.isin(np.arange(128), [*range(65, 91), *range(97, 123)])] = 32


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding row and text index of every subword."""
    framed = np.full(len(data) + 2 * len(offsets) + 2, 32, np.uint8)
    places = np.arange(len(data)) + 2 * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    framed[places] = _PLAIN[data]
    ends = offsets[1:] + 2 * np.arange(1, len(offsets)) + 1
    rows, where = [], []
    for size, factor in SUBWORDS:
        code = np.zeros(len(framed) - size + 1, np.uint32)
        whole = np.ones(len(code), bool)
        for k in range(size):
            piece = framed[k:len(code) + k]
            code |= piece.astype(np.uint32) << np.uint32(8 * k)
            if 0 < k < size - 1:
                whole &= piece != 32
        at = np.flatnonzero(whole)
        rows.append((code[at] * np.uint32(factor)) >> np.uint32(32 - ROW_BITS))
        where.append(np.searchsorted(ends, at, "right"))
    return np.concatenate(rows), np.concatenate(where)


def subword_counts(text: str) -> np.ndarray:
    """Embedding rows of the distinct subwords of a text, followed by how often each occurs."""
    return np.concatenate(np.unique(subwords(*utf8(pa.array([text])))[0], return_counts=True))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Class scores per embedding row, with calibration; ``reject_below`` bounds the accepted scores."""

    labels: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, where = subwords(data, offsets)
        n = len(offsets) - 1
        counts = np.maximum(np.bincount(where, minlength=n), 1)
        sums = np.stack([np.bincount(where, c[rows], minlength=n) for c in self.scores.T], 1)
        return sums / counts[:, None] + self.bias

    def logits_of_counts(self, counted: np.ndarray) -> np.ndarray:
        """The same for one text, given its :func:`subword_counts`."""
        rows, counts = np.split(counted, 2)
        return counts.astype(float) @ self.scores[rows] / max(counts.sum(), 1) + self.bias

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return softmax(self.logits(data, offsets) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(counted: list[np.ndarray], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 0.5,
          least_accuracy: float = 0.9) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, given as :func:`subword_counts`, and calibrate on the rest."""
    names = sorted(set(labels))
    truth = np.searchsorted(names, labels)
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.1, (1 << ROW_BITS, width)).astype(np.float32)
    linear, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    aside = np.arange(len(counted)) % 5 == 4 if len(counted) >= 50 else np.zeros(len(counted), bool)
    fitted = np.flatnonzero(~aside)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fitted):
            ids, counts = np.split(counted[i], 2)
            if not len(ids):
                continue
            weights = (counts / counts.sum()).astype(np.float32)
            mean = weights @ table[ids]
            error = softmax(mean @ linear + bias)
            error[truth[i]] -= 1
            back = linear @ error
            linear -= step * np.outer(mean, error)
            bias -= step * np.float32(0.1) * error
            # Each subword carries a small part of the average, so its own step is larger.
            table[ids] -= step * np.float32(10) * weights[:, None] * back
    model = LanguageModel(names, table @ linear, bias)
    if aside.any():
        logits = np.stack([model.logits_of_counts(counted[i]) for i in np.flatnonzero(aside)])
        calibrate(model, logits, truth[aside], least_accuracy)
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, truth: np.ndarray, least_accuracy: float) -> None:
    """Set the temperature of least log loss, then the score bound.

    Predictions are rejected where those of similar score are right less than ``least_accuracy`` times as
    often as all are.  Wrong labels that occur at every score lower both alike and so reject nothing.
    """
    grid = np.geomspace(0.05, 20, 60)
    model.temperature = min(grid, key=lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    p = softmax(logits / model.temperature)
    best, right = p.max(1), p.argmax(1) == truth
    order = np.argsort(best, kind="stable")
    # Where this sum peaks, a rising curve fitted to the accuracy by score passes the bound.
    lacking = np.cumsum(least_accuracy * right.mean() - right[order])
    rejected = int(lacking.argmax()) + 1 if lacking.max() > 0 else 0
    # Where even the least certain predictions hold, scores well below all of them are still rejected.
    model.reject_below = float(best[order[rejected]]) - 1e-9 if rejected else 0.5 * float(best.min())


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` texts of each label; rows without a text or label don't count."""
    sample, _ = labelled_sample(labelled.where(labelled[text].isNotNull()), key, lang, per_language)
    counted, labels = collected_features(sample, key, text, lang, subword_counts)
    if not labels:
        return LanguageModel([], np.zeros((1 << ROW_BITS, 0)), np.zeros(0))
    return train(counted, labels)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``; columns of these names are replaced."""
    made = ["lang_pred", "score", "accepted"]
    kept = [c for c in docs.columns if c not in made]
    shown = [c for c in kept if not (drop_text and c == text)]
    schema = T.StructType([docs.schema[c] for c in shown] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.labels, UNDETERMINED], object)
        for batch in byte_slices(batches, text, 4 << 20):
            known = np.array([has_letter(t) for t in batch.column(text).to_pylist()], bool) & bool(model.labels)
            best, score = np.full(len(known), len(model.labels)), np.zeros(len(known))
            if known.any():
                p = model.probabilities(*utf8(batch.column(text)))
                best, score = np.where(known, p.argmax(1), best), np.where(known, p.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in shown), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(known & (score >= model.reject_below))], [*shown, *made])

    return docs.select(*kept).mapInArrow(predict, schema)
