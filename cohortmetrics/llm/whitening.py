"""Whitened embeddings on the leading principal components, found by a Jacobi-Davidson iteration.

The covariance matrix is never built.  Spark multiplies it with a few columns
at a time: each task adds up the products of its own vectors, and only sums of
the size of those columns come back.  The iteration keeps a small subspace,
takes its best approximations (Rayleigh-Ritz), and extends it by solving the
projected correction equation of every open pair with MINRES, all pairs in one
distributed product a step.  Pairs whose residual has reached double precision
are locked.

Entries are rounded down to steps of ``1 / scale`` and centred as whole
numbers, so a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.storage import stored

BLOCK_ENTRIES = 1 << 20
#: Columns that the subspace may have, as a multiple of the wanted pairs, and how many stay after a restart.
MOST_COLUMNS, KEPT_COLUMNS = 16, 3
MINRES_STEPS = 4
MOST_ROUNDS = 500


def rounded_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``size`` finite entries, and those entries as whole steps."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    with np.errstate(invalid="ignore"):
        steps = np.floor(values * scale)
        fine = (np.abs(steps) < 2.0**62).all(1)
    return rows[fine], steps[fine].astype(np.int64)


def _packed(size: int, scale: int, offset: int):
    """Blocks of vectors, each in the smallest type that holds its entries."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, steps = rounded_vectors(batch.column(0), size, scale)
            for at in range(0, len(steps), max(1, BLOCK_ENTRIES // size)):
                block = steps[at:at + max(1, BLOCK_ENTRIES // size)] + offset
                kind = next(k for k in (np.int32, np.int64) if (block.astype(k) == block).all())
                yield pa.RecordBatch.from_arrays([pa.array([len(block)], pa.int64()), pa.array([block.astype(kind).tobytes()], pa.binary())],
                                                 ["n", "block"])

    return pack


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, block in zip(batch.column("n").to_pylist(), batch.column("block")):
            data = block.as_buffer()
            yield np.frombuffer(data, np.int32 if len(data) == 4 * n * size else np.int64).reshape(n, size)


@dataclass
class Vectors:
    """Packed vectors with their number and mean; the mean is a whole number and a rest below one."""

    blocks: DataFrame
    size: int
    n: int
    sums: np.ndarray

    @property
    def whole(self) -> np.ndarray:
        return self.sums // max(self.n, 1)

    @property
    def rest(self) -> np.ndarray:
        return (self.sums - self.n * self.whole) / max(self.n, 1)

    def added_up(self, part: Callable[[np.ndarray], np.ndarray], kind: str, length: int) -> np.ndarray:
        """Sum of ``part(block)`` over all blocks: first within each task, then by position."""
        size = self.size

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for block in _unpacked(batches, size):
                own = part(block).ravel()
                total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

        found = self.blocks.mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(length, np.int64 if kind == "bigint" else float)
        out[found.column("at").to_numpy()] = found.column("value").to_numpy()
        return out

    def times(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``columns``."""
        whole, rest = self.whole, self.rest

        def part(block: np.ndarray) -> np.ndarray:
            centred = (block - whole) - rest
            return centred.T @ (centred @ columns)

        return self.added_up(part, "double", columns.size).reshape(columns.shape) / self.n

    def variance(self) -> float:
        """Sum of the variances of all dimensions."""
        whole, rest = self.whole, self.rest
        return float(self.added_up(lambda block: (((block - whole) - rest) ** 2).sum(0), "double", self.size).sum() / self.n)


def read_vectors(rows: DataFrame, vector: str, scale: int, offset: int) -> Vectors:
    """Pack the vectors of the most frequent length once, so that each product reads little."""
    column = F.col(vector)
    sizes = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    blocks = stored(rows.select(column).mapInArrow(_packed(size, scale, offset), "n bigint, block binary"), "vector-blocks", compression="zstd")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    vectors = Vectors(blocks, size, n, np.zeros(size, np.int64))
    vectors.sums = vectors.added_up(lambda block: block.sum(0, dtype=np.int64), "bigint", size)
    return vectors


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``times(x) = right``, column by column, after a few steps each."""
    safe = lambda x: np.where(x > 0, x, 1)
    x, before = np.zeros_like(right), np.zeros_like(right)
    older, old = np.zeros_like(right), np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    now, left = right / safe(beta), beta.copy()
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = times(now)
        alpha = (now * image).sum(0)
        following = image - alpha * now - beta * before
        next_beta = np.linalg.norm(following, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        length = np.hypot(diagonal, next_beta)
        direction = (now - sin_old * beta * older - (sin * alpha + cos_old * cos * beta) * old) / safe(length)
        cos_old, cos, sin_old, sin = cos, diagonal / safe(length), sin, next_beta / safe(length)
        x += cos * left * direction
        left = -sin * left
        older, old, before, now, beta = old, direction, now, following / safe(next_beta), next_beta
    return x


def _new_directions(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add to ``basis`` what ``columns`` have outside of it."""
    out = np.zeros((len(basis), 0))
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column) - out @ (out.T @ column)
        if np.linalg.norm(column) > 1e-12 * size:
            column = column / np.linalg.norm(column)
            column = column - basis @ (basis.T @ column) - out @ (out.T @ column)
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out


def leading_pairs(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors of a symmetric matrix known by its products only."""
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, 2 * wanted))))[0]
    images = times(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if basis.shape[1] > MOST_COLUMNS * wanted:
            turn = turn[:, :KEPT_COLUMNS * wanted]
            basis, images, turn = basis @ turn, images @ turn, np.eye(turn.shape[1])
        best, image = basis @ turn[:, :wanted], images @ turn[:, :wanted]
        values = values[:wanted]
        residuals = image - best * values
        unlocked = np.linalg.norm(residuals, axis=0) > 2e-14 * np.sqrt(size) * values[0]
        if not unlocked.any():
            return values, best
        outside = lambda x: x - best @ (best.T @ x)
        shift = values[unlocked]
        correction = minres(lambda x: outside(times(x) - shift * x), -outside(residuals[:, unlocked]), MINRES_STEPS)
        fresh = _new_directions(basis, outside(correction))
        if not fresh.shape[1]:
            # Nothing is left outside: the images' rounding decides, so they are computed anew.
            basis = np.linalg.qr(basis @ turn)[0]
            images = times(basis)
            if basis.shape[1] == size:
                small = basis.T @ images
                values, turn = np.linalg.eigh((small + small.T) / 2)
                return values[::-1][:wanted], (basis @ turn)[:, ::-1][:, :wanted]
            continue
        basis, images = np.column_stack([basis, fresh]), np.column_stack([images, times(fresh)])
    raise ArithmeticError("the eigenvectors did not reach double precision")


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8,
           scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Each vector's whitened coordinates, one row for each of the leading ``components``.

    Returns ``key, component, n, deviation, whitened, explained,
    identity_error``: the number of vectors, the summed squares of
    ``n * x - sum(x)`` (NULL if beyond 64 bits), the coordinate, the
    component's share of the variance, and how far the covariance of all
    coordinates is from the identity.  ``x`` is ``floor(scale * entry) + offset``.

    Rows whose vector is null, has null or infinite entries, entries beyond 62
    bits or another length than most have no coordinates and are left out.
    Directions without variance are no components, so a table of equal vectors
    gives no rows; nor does an empty one.  Rows that repeat a key all count.
    """
    schema = T.StructType([
        T.StructField(key, rows.schema[key].dataType), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    vectors = read_vectors(rows, vector, scale, offset)
    variance = vectors.variance() if vectors.n else 0.0
    if not variance:
        return rows.sparkSession.createDataFrame([], schema)
    values, axes = leading_pairs(vectors.times, vectors.size, components)
    found = values > 1e-12 * values[0]
    values, axes = values[found], axes[:, found]
    onto = axes / np.sqrt(values)
    error = float(np.abs(onto.T @ vectors.times(onto) - np.eye(len(values))).max())
    n, size, sums, whole, rest = vectors.n, vectors.size, vectors.sums, vectors.whole, vectors.rest

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, steps = rounded_vectors(batch.column(1), size, scale)
            steps = steps + offset
            centred = (steps - whole) - rest
            # Sums modulo 2**64 are exact wherever the true sum fits.
            deviation = ((n * steps - sums) ** 2).sum(1)
            beyond = (centred**2).sum(1) * float(n) ** 2 >= 2.0**63
            many = len(values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(own, many))),
                pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(own))), pa.array(np.full(len(own) * many, n)),
                pa.array(np.repeat(deviation, many), mask=np.repeat(beyond, many)), pa.array((centred @ onto).ravel()),
                pa.array(np.tile(values / variance, len(own))), pa.array(np.full(len(own) * many, error))], schema.names)

    return rows.select(key, vector).mapInArrow(coordinates, schema)
