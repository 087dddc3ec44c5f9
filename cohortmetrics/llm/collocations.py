"""Phrases whose words occur together more often than apart, counted in tiles of frequency ranks.

Phrases grow by one word at a time: a phrase of ``k`` words is a pair of
overlapping phrases of ``k - 1`` words, and it can only be frequent if both are.
After each length the frequent phrases are ranked by frequency, and the next
length counts pairs of those ranks.  The pairs fall into square tiles.  A tile
with many pairs is counted in place, one counter for each pair of ranks; a tile
with few is sorted and counted as a list of coordinates.

Only a bounded number of ranks is sent to the tasks.  The other frequent
phrases are told from rare ones by a bit table of bounded size, and their pairs
are counted as sorted lists too, so every pair is counted whatever its rank.
Each task adds up its own counts before they are shuffled.

Phrases are told apart by 64-bit hashes of their halves.  Words are lower-cased
runs without space and tab inside pieces, which end at punctuation and line
ends.  Null counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.functions.bit_table import BitTable
from cohortmetrics.llm.storage import stored
from cohortmetrics.llm.texts import IS_SPACE, TO_LOWER, byte_slices, mixed, utf8, word_hashes, word_spans

RANKS = 1 << 16
TILE_BITS = 10
#: A tile is counted in place from this many pairs on.
DENSE_PAIRS = 1 << 15
HELD_PAIRS = 2_000_000
SLICE_BYTES = 4 << 20
UNKNOWN = "und"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_CLEAN = np.where(_ENDS_PIECE, 10, TO_LOWER).astype(np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, different for each language, the piece that holds it, and the text of each piece."""
    data, offsets = utf8(batch.column("text"))
    begins = np.sort(np.concatenate([offsets, np.flatnonzero(_ENDS_PIECE[data])]))
    text = np.searchsorted(offsets, begins[:-1], "right") - 1
    words, first = word_hashes(_CLEAN[data], begins)
    piece = np.repeat(np.arange(len(text)), np.diff(first))
    language = batch.column("language").to_numpy().view(np.uint64)
    return mixed(words ^ language[text[piece]]), piece, text


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count of each word in each slice of texts."""
    for batch in byte_slices(batches, "text", SLICE_BYTES):
        keys, piece, text = _words(batch)
        keys, one, counts = np.unique(keys, return_index=True, return_counts=True)
        row = text[piece[one]]
        data, offsets = utf8(batch.column("text"))
        data = _CLEAN[data]
        starts, _ = word_spans(data, offsets)
        gaps = np.append(np.flatnonzero(IS_SPACE[data]), len(data))
        ends = np.minimum(gaps[np.searchsorted(gaps, starts[one])], offsets[row + 1])
        raw = data.tobytes()
        words = pa.array([raw[a:b].decode() for a, b in zip(starts[one].tolist(), ends.tolist())], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)), words, pa.array(keys.view(np.int64)), pa.array(counts)],
                                         ["lang", "word", "key", "n"])


class Frequent:
    """Frequent phrases of one length as the tasks see them: the leading ones by rank, all by a bit table."""

    def __init__(self, phrases: DataFrame, ranks: int):
        """``phrases``: columns ``key`` and ``n``, each key once."""
        top = phrases.select("key", "n").orderBy(F.desc("n"), "key").limit(ranks).toArrow()
        keys = top.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.by_rank = keys[order], order.astype(np.int64), keys
        self.known = BitTable(phrases)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Frequency rank of each phrase, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase that two overlapping phrases make."""
    return mixed(left * _BASE + right)


def _added(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, in order, with its summed count."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, n, len(keys)).astype(np.int64)


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(left * RANKS + right, n)`` for all distinct pairs of ranks, counted tile by tile."""
    side, low, across = 1 << TILE_BITS, (1 << TILE_BITS) - 1, RANKS >> TILE_BITS
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    sizes = np.bincount(tile)
    found = []
    for t in np.flatnonzero(sizes >= DENSE_PAIRS):
        own = tile == t
        counts = np.bincount((left[own] & low) * side + (right[own] & low))
        at = np.flatnonzero(counts)
        found.append(((t // across * side + at // side) * RANKS + t % across * side + at % side, counts[at]))
    rest = sizes[tile] < DENSE_PAIRS
    found.append(np.unique(left[rest] * RANKS + right[rest], return_counts=True))
    return tuple(np.concatenate(x) for x in zip(*found))


def _pair_counts(frequent: Frequent, length: int):
    """Counts of all phrases of ``length`` words whose two halves are frequent, added up within a task.

    Halves that have a rank are named by it, others by their key.
    """

    def rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], ["left", "right", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            keys, piece, _ = _words(batch)
            for _ in range(length - 2):
                keys = _joined(keys[:-1], keys[1:])
            together = piece[length - 1:] == piece[:len(piece) - length + 1]
            known = frequent.known.may_hold(keys)
            at = np.flatnonzero(known[:-1] & known[1:] & together)
            left, right = keys[at], keys[at + 1]
            ranks = frequent.rank(left), frequent.rank(right)
            ranked = (ranks[0] >= 0) & (ranks[1] >= 0)
            more = tile_counts(ranks[0][ranked], ranks[1][ranked])
            address, n = _added(np.concatenate([address, more[0]]), np.concatenate([n, more[1]]))
            if len(n) > HELD_PAIRS:
                yield rows(address // RANKS, address % RANKS, n)
                address, n = address[:0], n[:0]
            left, right = left[~ranked], right[~ranked]
            _, one, counts = np.unique(_joined(left, right), return_index=True, return_counts=True)
            yield rows(left[one], right[one], counts)
        yield rows(address // RANKS, address % RANKS, n)

    return count


def _with_keys(frequent: Frequent):
    """Pairs with the keys of both halves and of the phrase that they make."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right")]
            if len(frequent.by_rank):
                ranked = (halves[0] < RANKS) & (halves[1] < RANKS)
                halves = [np.where(ranked, frequent.by_rank[np.where(ranked, x, 0).astype(np.int64)], x) for x in halves]
            yield pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in (_joined(*halves), *halves)), batch.column("n")],
                                             ["key", "left", "right", "n"])

    return name


def frequent_phrases(docs: DataFrame, text: str, lang: str, least: int, most_words: int, ranks: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words with ``least`` or more occurrences, and the words of each language.

    Returns ``(lang, words, key, n)`` and ``(lang, total)``.
    """
    language = F.coalesce(lang, F.lit(UNKNOWN))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("language"), F.col(text).alias("text"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, word string, key bigint, n bigint").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("n")), "word-counts", compression="zstd")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    last = stored(words.where(F.col("n") >= least).select("lang", F.array("word").alias("words"), "key", "n"), "phrases-1")
    found = last
    for length in range(2, most_words + 1):
        frequent = Frequent(last, ranks)
        counted = texts.select("language", "text").mapInArrow(_pair_counts(frequent, length), "left bigint, right bigint, n bigint")
        often = counted.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        pairs = often.mapInArrow(_with_keys(frequent), "key bigint, left bigint, right bigint, n bigint")
        begin = last.select(F.col("key").alias("left"), "lang", F.col("words").alias("begin"))
        end = last.select(F.col("key").alias("right"), F.element_at("words", -1).alias("end"))
        last = stored(pairs.join(begin, "left").join(end, "right").select(
            "lang", F.concat("begin", F.array("end")).alias("words"), "key", "n"), f"phrases-{length}")
        found = found.unionByName(last)
    return found, totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, most_words: int = 5,
                 top: int = 2000, ranks: int = RANKS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or more words with ``a`` occurrences is scored by the cut
    that explains it best: ``floor(1000 * a * n / (l * r))`` for ``l`` and
    ``r`` occurrences of its parts and ``n`` words in all, the lowest of all
    cuts, the leftmost of equal ones.  Phrases that occur only inside one
    longer phrase are left out.  Phrases with equal scores come by ``a``, then
    by their bytes.  Texts without a language count as ``und``; an empty table
    gives no rows, and rows that repeat each count.  ``ranks``, at most 65,536,
    is how many phrases of a length are counted in tiles; it changes no result.
    """
    found, totals = frequent_phrases(docs, text, lang, least, most_words, ranks)
    size, part = F.size("words"), lambda start, length: F.concat_ws(" ", F.slice("words", start, length))
    phrases = stored(found.select("lang", "words", part(F.lit(1), size).alias("phrase"), "n"), "phrases")
    known = phrases.select("lang", "phrase", "n")
    longer = phrases.where(size > 2)
    inside = longer.select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: part(i, k))))).alias("phrase"))
    whole = inside.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = phrases.where(size > 1).join(whole, ["lang", "phrase"], "left").where("within is null or within < n")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, size).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = lambda column: column.cast("decimal(19,0)")
    cuts = cuts.join(totals.withColumnRenamed("total", "n"), "lang").withColumn("above", exact(1000 * F.col("a")) * exact(F.col("n"))).withColumn(
        "below", exact(F.col("l")) * exact(F.col("r"))).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
