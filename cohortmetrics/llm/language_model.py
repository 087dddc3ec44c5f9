"""Language-model scores by deleted interpolation of word and word-pair estimates.

The probability of a token after its predecessor mixes the maximum-likelihood
estimates of the pair, of the token alone and a uniform share.  How much each
counts depends on how often the predecessor occurs: contexts fall into
buckets by powers of two, and each bucket has mixture weights of its own,
learned by expectation-maximisation on held-out counts, where every training
token is left out of the counts that predict it.

Counts cover the whole training part.  Texts are dealt into batches of bounded
bytes.  A batch sends each distinct token and pair once, as sorted 64-bit
hashes cut into ranges; one task per range adds up all batches' counts and
answers in the same order.  So no count table is broadcast or held whole, and
frequent words cost one entry per batch.

Tokens are lower-cased words and one end mark per text.  Null counts as the
empty text, which has the end mark only.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.storage import stored
from cohortmetrics.llm.texts import mixed, utf8, word_hashes

END, START = np.uint64(0xE2D), np.uint64(0x57A27)
BATCH_BYTES = 4 << 20
BUCKETS = 48
HALVES = 2


def tokens_and_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of all pairs of a token and its predecessor, and where each text's begin."""
    words, first = word_hashes(*utf8(column))
    first = first + np.arange(len(first))
    tokens = np.full(first[-1], END)
    last = first[1:] - 1
    inner = np.ones(len(tokens), bool)
    inner[last] = False
    tokens[inner] = words
    before = np.concatenate([[START], tokens[:-1]])
    before[first[:-1]] = START
    return tokens, mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens), first


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a batch, the place in them of each token and then each pair, and text starts."""
    tokens, pairs, first = tokens_and_pairs(column)
    keys, places = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    return keys, places, first


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: the zeros of small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel() for x in column]


def _sent(parts: int):
    edges = (np.arange(1, parts, dtype=object) * (2**64 // parts)).astype(np.uint64)

    def send(batch: pa.Table) -> pa.Table:
        keys, places, first = _keys(batch.column("text"))
        learned = np.repeat(~batch.column("held_out").to_numpy(), np.diff(first))
        counts = np.bincount(places, np.concatenate([learned, learned]), len(keys)).astype(np.int64)
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        # Sorted keys are sent as their differences, which are smaller numbers.
        rows = [(i, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        ranges, sent, own = zip(*rows)
        return pa.table({"range": pa.array(ranges, pa.int32()), "batch": pa.array([batch.column("batch")[0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array(sent, pa.binary()), "counts": pa.array(own, pa.binary())})

    return send


def _totals(part: pa.Table) -> pa.Table:
    """Corpus counts for the keys that each batch sent, in the order sent."""
    sent = [np.cumsum(x, dtype=np.uint64) for x in _unpacked(part.column("keys"), np.uint64)]
    own = np.concatenate(_unpacked(part.column("counts"), np.int64))
    _, places = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(places, own).astype(np.int64)[places]
    ends = np.cumsum([len(x) for x in sent])
    answers = [_packed(x) for x in np.split(totals, ends[:-1])]
    return pa.table({"batch": part.column("batch"), "range": part.column("range"), "totals": pa.array(answers, pa.binary())})


def _answered(texts: pa.Table, answers: pa.Table) -> pa.Table:
    keys, places, first = _keys(texts.column("text"))
    answers = answers.sort_by("range")
    totals = np.concatenate(_unpacked(answers.column("totals"), np.int64))[places]
    starts = pa.array(first, pa.int32())
    words, pairs = np.split(totals, 2)
    return pa.table({"id": texts.column("id"), "held_out": texts.column("held_out"),
                     "words": pa.ListArray.from_arrays(starts, pa.array(words)),
                     "pairs": pa.ListArray.from_arrays(starts, pa.array(pairs))})


def corpus_counts(docs: DataFrame, key: str, text: str, held_out: F.Column) -> DataFrame:
    """``(id, held_out, words, pairs)``: for each token of a text its count and its pair's in the training part."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(total // BATCH_BYTES) + 1
    batch = F.pmod(F.xxhash64(key), F.lit(parts)).alias("batch")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"), batch)
    sent = texts.groupBy("batch").applyInArrow(_sent(parts), "range int, batch bigint, keys binary, counts binary")
    answers = sent.groupBy("range").applyInArrow(_totals, "batch bigint, range int, totals binary")
    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("held_out", T.BooleanType()),
                           T.StructField("words", T.ArrayType(T.LongType())), T.StructField("pairs", T.ArrayType(T.LongType()))])
    return texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(_answered, schema)


@dataclass
class Interpolation:
    """Size of the training part and mixture weights per bucket: pair, token, uniform."""

    tokens: int
    distinct: int
    texts: int
    weights: np.ndarray

    def log10(self, words: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each token, given its count and its pair's."""
        context = _contexts(words, first, self.texts)
        w = self.weights[_bucket(context)]
        return np.log10(w[:, 0] * pairs / np.maximum(context, 1) + w[:, 1] * words / max(self.tokens, 1)
                        + w[:, 2] / (self.distinct + 1))


def _contexts(words: np.ndarray, first: np.ndarray, texts: int) -> np.ndarray:
    """How often each token's predecessor occurs; that of the first token is the start of a text."""
    context = np.concatenate([[texts], words[:-1]])
    context[first[:-1]] = texts
    return context


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1]


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, pairs = batch.column("words"), batch.column("pairs")
    return (words.flatten().to_numpy(), pairs.flatten().to_numpy(),
            np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]))


def _cells(texts: int):
    """Number of training tokens by context bucket and by the sizes of their held-out estimates, in half powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, pairs, first = _arrays(batch)
            context = _contexts(words, first, texts) - 1
            with np.errstate(divide="ignore"):
                ratio = np.where(pairs > 1, np.round(-HALVES * np.log2((pairs - 1) / np.maximum(context, 1))), 127)
                alone = np.where(words > 1, np.round(HALVES * np.log2(words - 1)), 127)
            cell = (_bucket(context) * 128 + ratio.astype(int)) * 128 + alone.astype(int)
            cells, counts = np.unique(cell, return_counts=True)
            distinct = np.bincount(np.searchsorted(cells, cell), 1 / words)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts), pa.array(distinct)], ["cell", "n", "types"])

    return count


def learn(counts: DataFrame, rounds: int = 40) -> Interpolation:
    """Fit the mixture weights on the stored result of :func:`corpus_counts`."""
    training = counts.where(~F.col("held_out"))
    texts = training.count()
    rows = training.select("words", "pairs").mapInArrow(_cells(texts), "cell bigint, n bigint, types double").groupBy(
        "cell").agg(F.sum("n"), F.sum("types")).orderBy("cell").collect()
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS + 20, 1))
    weights[0] = [0, 0.7, 0.3]
    if not rows:
        return Interpolation(0, 0, 0, np.tile([0.0, 0.0, 1.0], (BUCKETS + 20, 1)))
    cell, n, types = (np.array(x) for x in zip(*rows))
    size, distinct = int(n.sum()), round(types.sum())
    bucket, ratio, alone = cell >> 14, cell >> 7 & 127, cell & 127
    estimates = np.stack([np.where(ratio == 127, 0, 2.0 ** (-ratio / HALVES)),
                          np.where(alone == 127, 0, 2.0 ** (alone / HALVES) / max(size - 1, 1)),
                          np.full(len(cell), 1 / (distinct + 1))], 1)
    for _ in range(rounds):
        parts = weights[bucket] * estimates
        parts *= (n / parts.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, p, len(weights)) for p in parts.T], 1)
        # A few imagined tokens keep every weight above 0 and give buckets without tokens the last weights.
        sums += 0.5 * weights
        weights = sums / sums.sum(1, keepdims=True)
        weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return Interpolation(size, distinct, texts, weights)


def score(docs: DataFrame, held_out: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the rows where ``held_out`` is not true.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  The base score uses token counts with one added to each.
    """
    counts = stored(corpus_counts(docs, key, text, held_out), "token-counts", compression="zstd")
    model = docs.sparkSession.sparkContext.broadcast(learn(counts))
    size, distinct = model.value.tokens, model.value.distinct
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("held_out", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
        *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score"))])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, pairs, first = _arrays(batch)
            add = lambda values: np.add.reduceat(values, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(add((words > 0).astype(np.int64))),
                 pa.array(np.full(batch.num_rows, size)), pa.array(add(np.log10((words + 1) / (size + distinct + 1)))),
                 pa.array(add(model.value.log10(words, pairs, first)))], schema.names)

    return counts.mapInArrow(scores, schema)
