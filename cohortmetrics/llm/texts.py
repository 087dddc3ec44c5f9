"""Text columns inside Arrow tasks: byte views, byte-bounded slices and hashed words.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``, with
A-Z lower-cased.  UTF-8 never uses those bytes inside a longer character, so
working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

#: ASCII marks and control characters as seen when only letters and digits matter.
LETTERS_ONLY = TO_LOWER.copy()
LETTERS_ONLY[[c for c in range(128) if not chr(c).isalnum()]] = 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)[TO_LOWER]
_BYTE_VALUES[IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and for each row the index of its first word (with an end mark)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased word, and for each row the index of its first word."""
    starts, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    data = data[starts[0]:]
    begins = starts - starts[0]
    lengths = np.diff(np.append(begins, len(data)))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    weights = powers[np.arange(len(data)) - np.repeat(begins, lengths)]
    weights *= _BYTE_VALUES[data]
    return mixed(np.add.reduceat(weights, begins)), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per row; a shorter row is one run; no words, none.

    Returns the hashes in row order and for each row the index of its first one.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    rows = np.repeat(np.arange(len(counts)), made)
    begins = first[:-1][rows] + np.arange(ends[-1]) - ends[:-1][rows]
    length = np.minimum(counts, size)[rows]
    out = np.zeros(len(begins), np.uint64)
    for k in range(size):
        live = slice(None) if k == 0 or (length > k).all() else length > k
        out[live] = out[live] * _BASE + words[begins[live] + k]
    return mixed(out), ends


def packed_texts(column: pa.Array) -> pa.Array:
    """Each text compressed on its own, behind its length: less than half the bytes to shuffle.  Null counts as empty."""
    codec = pa.Codec("zstd")
    data = [(x.as_py() or "").encode() for x in column]
    return pa.array([len(x).to_bytes(8, "little") + codec.compress(x, asbytes=True) for x in data], pa.binary())


def unpacked_texts(column: pa.Array) -> list[bytes]:
    """The texts, as bytes, that :func:`packed_texts` has packed; null stays None."""
    codec = pa.Codec("zstd")
    return [None if x is None else codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in column.to_pylist()]
