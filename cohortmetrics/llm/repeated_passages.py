"""Remove passages that occur more than once in a corpus, found with suffix arrays.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another.  The result is exact, and no
suffix leaves its text unless its surroundings repeat:

* Every string of ``length`` bytes is assigned to the smallest hashed run of 50
  bytes in it, its anchor, so equal strings have equal anchors.  Neighbouring
  strings with one anchor form a stretch of text.
* Only stretches whose anchor occurs again can hold a repeat.  Equal stretches
  are counted, and one of each goes on.
* Stretches that share an anchor but differ are brought together in shards.
  Each shard's suffix array is induced, and the permuted common prefixes show
  which strings in it occur twice.

An anchor with very many different stretches, such as the edge of a notice on
most pages, is split: its strings are counted one by one, by hash, so that no
task has to hold all copies of one string.

Texts do not travel for this.  Each pass reads them where they are, and tables
of bits tell which stretches and texts matter (see
:mod:`cohortmetrics.functions.bit_table`).  Only those texts that lose something
are shuffled once, compressed.

Texts are UTF-8 bytes; null counts as empty.  Rows that repeat a key must be
copies of each other.  Rows without a key count as occurrences but stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.functions.bit_table import BitTable
from cohortmetrics.llm.storage import stored
from cohortmetrics.llm.suffix_array import permuted_common_prefixes, suffix_array
from cohortmetrics.llm.texts import byte_slices, mixed, packed_texts, unpacked_texts, utf8

GRAM = 50
SHARD_BYTES = 1 << 20
MOST_STRETCHES = 4000

_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class _Hashes:
    """Hashes of any stretch of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full((2, len(data) + 1), [[_BASE], [_INVERSE]])
        powers[:, 0] = 1
        np.multiply.accumulate(powers, axis=1, out=powers)
        self.back = powers[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[0, :-1], out=self.sums[1:])

    def __call__(self, start, stop) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """``(row, start, strings, anchor hash, content hash)`` of all stretches; starts count from the row's own."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = _Hashes(data)
    starts = np.arange(n - GRAM + 1)
    grams = mixed((hashes.sums[GRAM:] - hashes.sums[:-GRAM]) * hashes.back[:len(starts)])
    # Smallest hash in each window, the leftmost of equal ones: hash above, position below.
    least = (grams >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    valid = np.arange(len(anchors)) + length <= offsets[row + 1]
    fresh = np.ones(len(anchors), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
    begin = np.flatnonzero(fresh & valid)
    ends = np.flatnonzero(valid & np.append(fresh[1:] | ~valid[1:], True))
    return row[begin], begin - offsets[row[begin]], ends - begin + 1, mixed(grams[anchors[begin]]), hashes(begin, ends + length)


def _stretches_of(docs: DataFrame, key: str, text: str, length: int, anchors: BitTable | None = None) -> DataFrame:
    """All stretches, or those that ``anchors`` may hold."""
    schema = T.StructType([T.StructField("node", docs.schema[key].dataType), *(
        T.StructField(c, T.LongType()) for c in ("at", "strings", "anchor", "content"))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text, 2 << 20):
            row, *found = stretches(*utf8(batch.column(text)), length)
            if anchors is not None:
                own = anchors.may_hold(found[2])
                row, *found = (x[own] for x in (row, *found))
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(row)), *(
                pa.array(x.view(np.int64)) for x in found)], schema.names)

    return docs.select(key, text).mapInArrow(find, schema)


def _place(node: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of a place: that of the text's key with the stretch's start."""
    return mixed(node.view(np.uint64) ^ mixed(at.astype(np.uint64)))


def _places_of(samples: DataFrame) -> BitTable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _place(*(batch.column(c).to_numpy() for c in ("node", "at")))
            yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64))], ["key"])

    return BitTable(samples.select(F.xxhash64("node").alias("node"), "at").mapInArrow(hashed, "key bigint"))


def _sampled(docs: DataFrame, key: str, text: str, length: int, samples: DataFrame, made, schema: str) -> DataFrame:
    """``made(anchors, contents, strings, bytes)`` of the stretches at the places of ``samples``.

    A few other stretches pass the bit table; those that are copies of samples are dropped again.
    """
    places = _places_of(samples)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 2 << 20):
            data, offsets = utf8(batch.column("text"))
            row, at, strings, anchor, content = stretches(data, offsets, length)
            own = places.may_hold(_place(batch.column("node").to_numpy()[row], at))
            if own.any():
                begin, raw = (offsets[row] + at)[own], data.tobytes()
                ends = begin + strings[own] + length - 1
                yield made(anchor[own].view(np.int64), content[own].view(np.int64), strings[own],
                           [raw[a:b] for a, b in zip(begin.tolist(), ends.tolist())])

    return docs.select(F.xxhash64(key).alias("node"), F.col(text).alias("text")).mapInArrow(
        find, schema).dropDuplicates(["anchor", "content"])


def _cut(shards: int):
    """The bytes of stretches, each with the shard of its anchor."""

    def cut(anchor: np.ndarray, content: np.ndarray, strings: np.ndarray, own: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, (anchor % shards, anchor, content)), pa.array(own, pa.binary())],
                                          ["shard", "anchor", "content", "bytes"])

    return cut


def _hashed(length: int):
    """The hashes of all strings in stretches, in order."""

    def hashed(anchor: np.ndarray, content: np.ndarray, strings: np.ndarray, own: list[bytes]) -> pa.RecordBatch:
        starts = [np.arange(n) for n in strings]
        found = [_Hashes(np.frombuffer(x, np.uint8))(at, at + length).view(np.int64) for at, x in zip(starts, own)]
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(found, pa.list_(pa.int64()))],
                                          ["anchor", "content", "hashes"])

    return hashed


def _repeats(length: int):
    """Ranges of strings that occur twice in a shard, by its suffix array."""

    def find(shard: pa.Table) -> pa.Table:
        parts = shard.column("bytes").to_pylist()
        text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
        sizes = np.array([len(p) + 1 for p in parts])
        begins = np.cumsum(sizes) - sizes
        order = suffix_array(text, 2 * length)
        _, shared = permuted_common_prefixes(text, order, length + 8)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(shared[order] < length)
        owner = np.repeat(np.arange(len(parts)), sizes)
        whole = np.arange(len(text)) + length < begins[owner] + sizes[owner]
        twice = whole & (np.bincount(group, whole)[group] > 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], twice, [False]])))
        starts, stops = edges[::2], edges[1::2]
        own = owner[starts]
        return pa.table({"anchor": shard.column("anchor").take(own), "content": shard.column("content").take(own),
                         "from": pa.array(starts - begins[own]), "to": pa.array(stops - begins[own])})

    return find


def _counted(hashes: DataFrame) -> DataFrame:
    """Ranges of strings that occur twice in stretches, given the hashes of their strings.

    Copies are added up before they are shuffled, and the join back to the stretches can be split.
    """
    hashes = stored(hashes, "string-hashes")
    strings = hashes.select("anchor", "content", F.posexplode("hashes").alias("from", "string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    start = F.col("from").cast("long")
    return strings.join(twice, "string").select("anchor", "content", start.alias("from"), (start + 1).alias("to"))


def repeated_spans(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``(node, spans)``: byte ranges ``(start, end)`` that repeated strings cover; they may overlap."""
    again = _stretches_of(docs, key, text, length).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    again = BitTable(stored(again, "anchors"), "anchor")
    places = stored(_stretches_of(docs, key, text, length, again), "repeated-anchors")
    kinds = places.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("node", "at", "strings")).alias("one"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    samples = stored(kinds.join(several, "anchor").select("kinds", "one.*"), "stretches")
    few, many = samples.where(F.col("kinds") <= MOST_STRETCHES), samples.where(F.col("kinds") > MOST_STRETCHES)
    size = few.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    cut = _sampled(docs, key, text, length, few, _cut(int(size // SHARD_BYTES) + 1),
                   "shard bigint, anchor bigint, content bigint, bytes binary")
    partly = cut.groupBy("shard").applyInArrow(_repeats(length), "anchor bigint, content bigint, from bigint, to bigint")
    if not many.isEmpty():
        partly = partly.unionByName(_counted(_sampled(
            docs, key, text, length, many, _hashed(length), "anchor bigint, content bigint, hashes array<bigint>")))
    wholly = kinds.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("from"), F.col("one.strings").alias("to"))
    ranges = places.join(partly.unionByName(wholly), ["anchor", "content"])
    span = F.struct((F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to") + length - 1).alias("end"))
    return ranges.groupBy("node").agg(F.collect_list(span).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                   keep_bytes: bool = True) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept_sha256[, kept])`` per row; ``kept`` holds the bytes that stay."""
    spans = stored(repeated_spans(docs, key, text, length).where("node is not null"), "spans")
    cut = BitTable(spans.select(F.xxhash64("node").alias("key")))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept_sha256", T.StringType()), *[T.StructField("kept", T.BinaryType())] * keep_bytes])
    node = T.StructField("node", docs.schema[key].dataType)
    sent = T.StructType([node, T.StructField("n_bytes", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("packed", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that may lose something go on compressed, the others as their digest."""
        for batch in byte_slices(batches, "text"):
            column = batch.column("text")
            travels = np.ones(len(column), bool) if keep_bytes else cut.may_hold(batch.column("hash").to_numpy())
            packed = iter(packed_texts(column.filter(pa.array(travels))).to_pylist())
            data = [None if t else (x.as_py() or "").encode() for x, t in zip(column, travels)]
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([None if x is None else len(x) for x in data], pa.int64()),
                pa.array([None if x is None else sha256(x).hexdigest() for x in data], pa.string()),
                pa.array([next(packed) if t else None for t in travels], pa.binary())], sent.names)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "packed", 2 << 20):
            rows = []
            texts = unpacked_texts(batch.column("packed"))
            for data, size, digest, spans in zip(texts, *(batch.column(c).to_pylist() for c in ("n_bytes", "digest", "spans"))):
                if data is None:
                    rows.append((size, 0, 0, digest, None))
                    continue
                gone = merged(spans)
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(gone), sha256(kept).hexdigest(), kept))
            columns = [pa.array(x, k) for x, k in zip(zip(*rows), (*[pa.int64()] * 3, pa.string(), pa.binary()))][:len(schema) - 1]
            yield pa.RecordBatch.from_arrays([batch.column("node"), *columns], schema.names)

    texts = docs.select(F.col(key).alias("node"), F.xxhash64(key).alias("hash"), F.col(text).alias("text")).mapInArrow(pack, sent)
    return texts.join(spans, "node", "left").mapInArrow(remove, schema)
