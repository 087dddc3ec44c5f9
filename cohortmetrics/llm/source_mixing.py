"""Mixing documents to target domain weights by soft membership.

A classifier learned from labelled documents gives each document a
probability for every domain.  Each document then gets a nonnegative rate (the
number of copies to train on) so that the expected tokens of every domain
match the targets.  The rates solve a least-squares problem by projected
gradient descent from rate 1: in each step Spark sums the expected tokens of
all domains, and every document moves along its own probabilities and stops
at 0.  Steps are measured in tokens, so a document's length does not change
its rate.  All rates follow from the short list of past steps, so nothing but
one vector of domain totals per step reaches the driver.  Documents that mostly
belong to domains with target 0 have rate 0 throughout.

Null and empty texts have no tokens and no words; they keep the rate that
their probabilities give.  Without any labelled document all rates stay 1, and an
empty table gives an empty result.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.labelled import collected_features, labelled_sample
from cohortmetrics.llm.language_id import softmax
from cohortmetrics.llm.texts import LETTERS_ONLY, byte_slices, utf8, word_hashes, word_spans

WORD_BITS = 20
UNLABELLED = "unlabelled"
#: Bytes as seen when reading words, and when reading the marks between them.
_VIEWS = np.stack([LETTERS_ONLY, np.where((LETTERS_ONLY == 32) & (np.arange(256) > 32), np.arange(256), 32)]).astype(np.uint8)


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and runs of marks of each text, and where each text's begin."""
    keys = []
    for view in _VIEWS:
        words, first = word_hashes(view[data], offsets)
        texts = np.repeat(np.arange(len(first) - 1), np.diff(first)) << WORD_BITS
        keys.append(texts | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys & ((1 << WORD_BITS) - 1), np.searchsorted(keys >> WORD_BITS, np.arange(len(offsets)))


def words_of(text: str) -> np.ndarray:
    """Distinct hashed words and runs of marks of one text."""
    return word_rows(*utf8(pa.array([text])))[0]


@dataclass
class DomainModel:
    """Softmax over the presence of hashed words."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, first = word_rows(data, offsets)
        n = len(offsets) - 1
        where = np.repeat(np.arange(n), np.diff(first))
        return softmax(np.stack([np.bincount(where, w[rows], minlength=n) for w in self.weights.T], 1) + self.bias)


def telling_words(rows: np.ndarray, where: np.ndarray, target: np.ndarray, per_domain: int) -> np.ndarray:
    """The hashed words whose presence differs most, in standard errors, between a domain and the others."""
    chosen = []
    for mine in target.T:
        inside = np.bincount(rows, mine[where], minlength=1 << WORD_BITS)
        outside = np.bincount(rows, minlength=1 << WORD_BITS) - inside
        n, m = max(mine.sum(), 1), max(len(mine) - mine.sum(), 1)
        pooled = (inside + outside + 1) / (n + m + 2)
        score = (inside / n - outside / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        chosen.append(np.argsort(-np.abs(score), kind="stable")[:per_domain])
    return np.unique(np.concatenate(chosen))


def train(bags: list[np.ndarray], labels: list[str], rates: dict[str, float], words_per_domain: int = 250, steps: int = 400,
          ridge: float = 1e-4) -> DomainModel:
    """Softmax on the most telling words by accelerated gradient descent.

    ``bags`` holds the :func:`words_of` each text; ``rates`` undo the sampling of the labels.
    """
    names, n = sorted(rates), len(bags)
    rows, where = np.concatenate(bags), np.repeat(np.arange(n), [len(bag) for bag in bags])
    target = np.eye(len(names))[np.searchsorted(names, labels)]
    ids = telling_words(rows, where, target, words_per_domain)
    used = np.isin(rows, ids)
    present = np.zeros((n, len(ids) + 1))
    present[:, -1] = 1
    present[where[used], np.searchsorted(ids, rows[used])] = 1
    # Words are scaled to equal energy, so that rare ones learn as fast as frequent ones.
    scale = 1 / np.sqrt(np.maximum(present.sum(0), 1) / n)
    present *= scale
    step = 2 / np.linalg.eigvalsh(present.T @ present / n).max()
    weights = ahead = np.zeros((len(ids) + 1, len(names)))
    for k in range(steps):
        slope = present.T @ (softmax(present @ ahead) - target) / n + ridge * ahead
        moved = ahead - step * slope
        ahead, weights = moved + k / (k + 3) * (moved - weights), moved
    whole = np.zeros((1 << WORD_BITS, len(names)), np.float32)
    whole[ids] = (weights * scale[:, None])[:-1]
    return DomainModel(names, whole, weights[-1] * scale[-1] - np.log([rates[k] for k in names]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "domain",
        per_domain: int = 2000) -> DomainModel:
    """Learn from about ``per_domain`` labelled documents of each domain; unlabelled rows don't count."""
    sample, rates = labelled_sample(labels.where(F.col(domain).isNotNull()), key, domain, per_domain)
    # The sample is bounded by the number of domains times per_domain, whatever the size of the tables.
    chosen = F.broadcast(sample.select(key, F.col(domain).alias("_domain")))
    bags, found = collected_features(docs.select(key, text).join(chosen, key), key, text, "_domain", words_of)
    if not found:
        return DomainModel([UNLABELLED], np.zeros((1 << WORD_BITS, 1), np.float32), np.zeros(1))
    return train(bags, found, {k: v for k, v in rates.items() if k in found})


def memberships(docs: DataFrame, model: DomainModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``tokens`` (words) and ``membership``, a probability per domain of the model."""
    made = ["tokens", "membership"]
    kept = [c for c in docs.columns if c not in made]
    shown = [c for c in kept if not (drop_text and c == text)]
    schema = T.StructType([docs.schema[c] for c in shown] + [
        T.StructField("tokens", T.LongType()), T.StructField("membership", T.ArrayType(T.DoubleType()))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text, 4 << 20):
            data, offsets = utf8(batch.column(text))
            p = shared.value.probabilities(data, offsets)
            lists = pa.ListArray.from_arrays(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32), p.ravel())
            tokens = np.diff(word_spans(data, offsets)[1])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in shown), pa.array(tokens), lists], [*shown, *made])

    return docs.select(*kept).mapInArrow(describe, schema)


def unwanted_domains(model: DomainModel, weights: dict[str, float]) -> np.ndarray:
    """Which of the model's domains have target 0."""
    return np.array([d != UNLABELLED and weights.get(d, 0.0) == 0 for d in model.domains])


def rates_after(steps: np.ndarray, members: np.ndarray, unwanted: np.ndarray) -> np.ndarray:
    """Rates of documents after the given steps, one row per step, from rate 1; 0 for mostly unwanted ones."""
    rates = np.ones(len(members))
    for step in steps:
        rates = np.maximum(0.0, rates + members @ step)
    return np.where(members[:, unwanted].sum(1) > 0.5, 0.0, rates)


def _matrix(column: pa.Array, domains: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def solve_steps(members: DataFrame, model: DomainModel, weights: dict[str, float], most: int = 60,
                tolerance: float = 2e-3, own_tolerance: float = 2e-2, strict: bool = True) -> np.ndarray:
    """Steps of the projected gradient for ``members`` (a stored table with tokens and membership).

    They end when each domain is within ``tolerance`` of all tokens and, if it has a target, within
    ``own_tolerance`` of that target.  If ``most`` steps do not suffice, that is an error, or with
    ``strict`` off a warning, which names the shares reached.
    """
    k = len(model.domains)
    if model.domains == [UNLABELLED]:
        return np.zeros((0, k))
    unknown = set(weights) - set(model.domains)
    if any(weights[d] > 0 for d in unknown):
        raise ValueError(f"no labelled document belongs to {sorted(unknown)}")
    share = np.array([weights.get(d, 0.0) for d in model.domains])
    unwanted = unwanted_domains(model, weights)

    def sums(steps: np.ndarray) -> np.ndarray:
        """Total tokens, expected tokens per domain and, of documents that can have a rate, their products between domains."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + k + k * k)
            for batch in batches:
                q, t = _matrix(batch.column("membership"), k), batch.column("tokens").to_numpy()
                rates = rates_after(steps, q, unwanted)
                total[0] += t.sum()
                total[1:1 + k] += (t * rates) @ q
                free = t * (q[:, unwanted].sum(1) <= 0.5)
                total[1 + k:] += ((q * free[:, None]).T @ q).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["at", "value"])

        parts = members.select("tokens", "membership").mapInArrow(partial, "at bigint, value double")
        return np.array([r[1] for r in parts.groupBy("at").agg(F.sum("value")).orderBy("at").collect()])

    steps = np.zeros((0, k))
    for _ in range(most):
        found = sums(steps)
        if not len(found) or not found[1 + k:].any():
            break
        target = share / share.sum() * found[0]
        missing = target - found[1:1 + k]
        allowed = np.where(target > 0, np.minimum(own_tolerance * target, tolerance * found[0]), tolerance * found[0])
        if (np.abs(missing) <= allowed).all():
            break
        # Each domain's equation is divided by the tokens it can move; the step is then safe for all of them.
        products = found[1 + k:].reshape(k, k)
        size = np.maximum(np.diag(products), 1.0)
        even = products / np.sqrt(np.outer(size, size))
        steps = np.vstack([steps, missing / size * 1.5 / np.linalg.eigvalsh(even).max()])
    else:
        shares = sums(steps)[1:1 + k] / max(found[0], 1)
        message = f"the mix misses its targets; shares reached: { {d: round(float(x), 4) for d, x in zip(model.domains, shares)} }"
        if strict:
            raise ArithmeticError(message)
        warnings.warn(message)
    return steps


def mix(members: DataFrame, model: DomainModel, weights: dict[str, float], to: str = "rate", most: int = 60,
        strict: bool = True) -> DataFrame:
    """``members`` with the rate of each document in column ``to`` (replaced if it exists)."""
    steps, k = solve_steps(members, model, weights, most, strict=strict), len(model.domains)
    unwanted = unwanted_domains(model, weights)
    kept = [c for c in members.columns if c != to]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = rates_after(steps, _matrix(batch.column("membership"), k), unwanted)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rates)], [*kept, to])

    return members.select(*kept).mapInArrow(
        rate, T.StructType([members.schema[c] for c in kept] + [T.StructField(to, T.DoubleType())]))
