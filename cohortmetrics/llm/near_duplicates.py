"""Near-duplicate groups by an inverted join of MinHash signature coordinates.

A document is the set of its word shingles; documents with equal sets form one
class.  Each class posts itself under the coordinate-value pairs of its
MinHash signature.  Two classes are compared in full if at least
``least_matches`` coordinates agree.  Such a pair must meet in the prefix of
both: the rarest values of a signature, all but the last ``least_matches - 1``.
Values that nobody shares are skipped, and so are classes that share too few.

Links are confirmed on the full sets, in two passes.  First every class meets
the smallest of each of its posting lists, which links most groups without
listing all of their pairs.  Then classes of different groups that still share
a list are compared, tile by tile.  At 64 coordinates and 34 matches a pair of
similarity 0.8 is missed with probability 3e-7.

Texts without words are linked with nothing.  Rows that repeat a key count as
one document; rows without a key belong to the group of an equal set, if any.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.functions.bit_table import BitTable
from cohortmetrics.llm.storage import stored
from cohortmetrics.llm.texts import byte_slices, mixed, packed_texts, shingle_hashes, unpacked_texts, utf8, word_hashes
from cohortmetrics.operators.identity import connected_components

TILE = 256
PARTNERS = 1000
COLUMNS = 4096

_FACTORS = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin."""
    runs, first = shingle_hashes(*word_hashes(*utf8(column)), size)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for a, b in zip(first, first[1:]):
        runs[a:b].sort()
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[fresh], np.searchsorted(rows[fresh], np.arange(len(first)))


def signatures(sets: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature of each set that is not empty, one row per set: 32 mixed bits of each smallest hash."""
    begins = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), coordinates), np.uint32)
    if len(begins):
        for k in range(coordinates):
            out[:, k] = mixed(np.minimum.reduceat((sets ^ _FACTORS[0, k]) * _FACTORS[1, k], begins)) >> np.uint64(32)
    return out


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int32)))


def _described(docs: DataFrame, key: str, text: str, size: int, coordinates: int) -> DataFrame:
    schema = T.StructType([
        T.StructField("node", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.BinaryType()), T.StructField("signature", T.ArrayType(T.IntegerType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text, 4 << 20):
            sets, first = shingle_sets(batch.column(text), size)
            counts = np.diff(first)
            content = [blake2b(sets[a:b], digest_size=16).digest() if b > a else None for a, b in zip(first, first[1:])]
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, coordinates, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts), pa.array(content, pa.binary()),
                 _lists(signatures(sets, first, coordinates).ravel(), ends)], schema.names)

    return docs.select(key, text).mapInArrow(describe, schema)


def _packed(docs: DataFrame, key: str, text: str, nodes: DataFrame) -> DataFrame:
    """``(node, packed)``: the compressed texts of ``nodes``, and of a few others, before any shuffle."""
    wanted = BitTable(nodes.select(F.xxhash64("node").alias("key")))
    schema = T.StructType([T.StructField("node", docs.schema[key].dataType), T.StructField("packed", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            own = batch.filter(pa.array(wanted.may_hold(batch.column("hash").to_numpy())))
            yield pa.RecordBatch.from_arrays([own.column("node"), packed_texts(own.column("text"))], schema.names)

    rows = docs.select(F.col(key).alias("node"), F.xxhash64(key).alias("hash"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, schema)


def _sets_of(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(pa.array(unpacked_texts(column), pa.binary()).cast(pa.string()), size)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets have a similarity of ``percent`` or more.

    Each text travels to its partner ``a``, whose own comes first.  A partner
    of very many is copied, so that no task gets all of its pairs.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    others = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), F.lit(1).alias("place"), "b")
    own = parts.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0).alias("place"), F.col("a").alias("b"))
    rows = others.unionByName(own).join(texts.withColumnRenamed("node", "b"), "b")
    schema = T.StructType([T.StructField(c, pairs.schema["a"].dataType) for c in ("a", "b")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, center = None, np.zeros(0, np.uint64)
        for batch in byte_slices(batches, "packed", 1 << 20):
            sets, first = _sets_of(batch.column("packed"), size)
            found = []
            for i, (a, part, place) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "part", "place")))):
                mine = sets[first[i]:first[i + 1]]
                if place == 0:
                    group, center = (a, part), mine.copy()
                elif group == (a, part):
                    at = np.minimum(np.searchsorted(center, mine), len(center) - 1)
                    common = np.count_nonzero(center[at] == mine)
                    if 100 * common >= percent * (len(center) + len(mine) - common):
                        found.append(i)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(found, pa.int64())) for c in ("a", "b")], schema.names)

    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "place").mapInArrow(compare, schema)


def _groups(postings: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a posting."""
    one = F.lit("").alias("org_id")
    edges = links.select(one, F.col("a").alias("src"), F.col("b").alias("dst"))
    edges = edges.unionByName(links.select(one, F.col("b").alias("src"), F.col("a").alias("dst"))).distinct()
    return connected_components(postings.select(one, "node").distinct(), edges).select("node", "component")


def _alike(pairs: DataFrame, marks: DataFrame, least_matches: int) -> DataFrame:
    """Pairs ``(a, b)`` with enough equal coordinates; ``marks``: ``(node, signature)``."""
    side = lambda name: marks.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    same = F.zip_with("signature_a", "signature_b", lambda x, y: x == y)
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.where(F.size(F.filter(same, lambda x: x)) >= least_matches).select("a", "b")


def _tiles(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the strays and of the others of each tile that has both; ``keys``: tile and whether stray."""
    order = np.lexsort(keys.T[::-1])
    for own in np.split(order, np.flatnonzero(np.diff(keys[order, 0])) + 1):
        mine, others = own[keys[own, 1] == 1], own[keys[own, 1] == 0]
        if len(mine) and len(others):
            yield mine, others


def _plausible(least_matches: int):
    """The rows of each tile that agree in enough coordinates with one of another group."""

    def choose(block: pa.Table) -> pa.Table:
        marks = block.column("signature").combine_chunks()
        marks = marks.flatten().to_numpy().reshape(len(marks), -1)
        group = block.column("component").to_numpy()
        kept = np.zeros(len(marks), bool)
        for mine, others in _tiles(np.stack([block.column(c).to_numpy() for c in ("tile", "stray")], 1)):
            matches = np.zeros((len(mine), len(others)), np.uint8)
            for k in range(marks.shape[1]):
                matches += marks[mine, k][:, None] == marks[others, k]
            close = (matches >= least_matches) & (group[mine][:, None] != group[others])
            kept[mine[close.any(1)]] = True
            kept[others[close.any(0)]] = True
        return block.drop_columns(["signature", "bag"]).filter(pa.array(kept))

    return choose


def _compared(size: int, percent: int):
    """Links between the strays and the others of each block, one for each stray and group that it resembles."""

    def compare(block: pa.Table) -> pa.Table:
        found = []
        values, first = _sets_of(block.column("packed"), size)
        ends, sizes = first[1:], np.diff(first)
        keys = np.stack([block.column(c).to_numpy() for c in ("tile", "stray")], 1)
        node, group = (block.column(c).to_numpy() for c in ("node", "component"))
        for mine, others in _tiles(keys):
            parts = [np.concatenate([values[ends[i] - sizes[i]:ends[i]] for i in side]) for side in (mine, others)]
            shared = np.intersect1d(np.unique(parts[0]), np.unique(parts[1]))
            common = np.zeros((len(mine), len(others)), np.float32)
            at = [np.searchsorted(shared, part) for part in parts]
            row = [np.repeat(np.arange(len(side)), sizes[side]) for side in (mine, others)]
            held = [shared[np.minimum(a, len(shared) - 1)] == part if len(shared) else np.zeros(len(a), bool) for a, part in zip(at, parts)]
            for start in range(0, len(shared), COLUMNS):
                pair = []
                for a, r, h, side in zip(at, row, held, (mine, others)):
                    use = h & (a >= start) & (a < start + COLUMNS)
                    pair.append(np.zeros((len(side), COLUMNS), np.float32))
                    pair[-1][r[use], a[use] - start] = 1
                common += pair[0] @ pair[1].T
            alike = 100 * common >= percent * (sizes[mine][:, None] + sizes[others] - common)
            alike &= group[mine][:, None] != group[others]
            for i, j in zip(*np.nonzero(alike)):
                found.append((node[mine[i]], node[others[j]], group[others[j]]))
        once = {(a, g): b for a, b, g in found}
        return pa.table({"a": pa.array([a for a, _ in once], block.schema.field("node").type),
                         "b": pa.array(list(once.values()), block.schema.field("node").type)})

    return compare


def _links_between_groups(postings: DataFrame, groups: DataFrame, marks: DataFrame, packed, size: int, percent: int, least_matches: int) -> DataFrame:
    """Links between classes of different groups that share a posting list.

    Lists are gathered by the largest group in them.  Its strays, the classes
    of other groups, are compared with all classes of these lists in tiles of
    bounded size, so that neither pairs nor large groups are ever listed.
    Signatures come first, and only rows with a likely partner bring their text.
    ``packed`` gives the compressed texts of a table of nodes.
    """
    grouped = postings.select("value", "node").join(groups, "node")
    sizes = grouped.groupBy("value", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("value").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups")
    ).where("groups > 1").drop("groups")
    met = stored(grouped.join(main, "value").select("main", "node", "component").distinct(), "open-lists")
    tiles = met.groupBy("main").agg(
        F.ceil(F.count("*") / TILE).alias("across"), F.ceil(F.count_if(F.col("component") != F.col("main")) / TILE).alias("down"))
    placed = met.join(tiles, "main").withColumn("at", F.xxhash64("node"))
    column, line = F.pmod("at", "across"), F.pmod("at", "down")
    others = placed.withColumn("stray", F.lit(0)).withColumn("tile", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("down") - 1), lambda i: F.xxhash64("main", i, column))))
    strays = placed.where("component != main").withColumn("stray", F.lit(1)).withColumn("tile", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.xxhash64("main", line, i))))
    rows = stored(others.unionByName(strays).select("tile", "stray", "node", "component"), "tiles")
    bags = int(rows.count() // (8 * TILE)) + 1
    bag = F.pmod("tile", F.lit(bags)).alias("bag")
    rows = stored(rows.join(marks, "node").select("tile", "stray", "node", "component", "signature", bag).groupBy("bag").applyInArrow(
        _plausible(least_matches), rows.schema), "likely-tiles")
    bags = int(rows.count() // (8 * TILE)) + 1
    return rows.join(packed(rows.select("node").distinct()), "node").groupBy(F.pmod("tile", F.lit(bags)).alias("bag")).applyInArrow(
        _compared(size, percent), T.StructType([T.StructField("a", postings.schema["node"].dataType), T.StructField("b", postings.schema["node"].dataType)]))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80,
    coordinates: int = 64, least_matches: int = 34,
) -> DataFrame:
    """``(key, n_shingles, component_id)`` per row: set size and smallest key reachable over links."""
    described = stored(_described(docs, key, text, shingle_words, coordinates), "signatures")
    classes = described.where("content is not null").groupBy("content").agg(F.min("node").alias("head"))
    heads = described.join(classes.select(F.col("head").alias("node")), "node", "left_semi")

    pair = F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")
    values = heads.dropDuplicates(["node", "content"]).select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", pair.alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = values.join(shared, "value").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held")
    )
    held = stored(held.where(F.size("held") >= least_matches).select("node", F.col("held.value").alias("values")), "shared-values")
    prefix = F.slice("values", F.lit(1), F.size("values") - (least_matches - 1))
    posted = held.select("node", F.explode(prefix).alias("value"))
    lists = posted.groupBy("value").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    postings = stored(posted.join(lists, "value"), "postings")

    # A key that repeats stands for copies of one text.
    packed = lambda nodes: _packed(docs, key, text, nodes).dropDuplicates(["node"])
    marks = described.where("content is not null").select("node", "signature").dropDuplicates(["node"]).join(
        postings.select("node").distinct(), "node", "left_semi")
    marks = stored(marks, "candidate-signatures")
    star = postings.where("a < node").select("a", F.col("node").alias("b")).distinct()
    star = stored(_alike(star, marks, least_matches), "pairs")
    partners = star.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = stored(_confirmed(star, packed(partners), shingle_words, percent), "links")
    groups = _groups(postings, links)
    more = stored(_links_between_groups(postings, groups, marks, packed, shingle_words, percent, least_matches), "more-links")
    if not more.isEmpty():
        groups = _groups(postings, links.unionByName(more))

    found = classes.join(groups, F.col("head") == F.col("node"), "left").select(
        "content", F.coalesce("component", "head").alias("component_id"))
    rows = described.select(F.col("node").alias(key), "n_shingles", "content").join(found, "content", "left")
    return rows.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
