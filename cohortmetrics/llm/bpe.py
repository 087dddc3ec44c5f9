"""Token ids of whole texts, and texts from token ids, with a public byte-pair vocabulary.

Texts are cut before white space, where the supported ``.json`` files start a
new piece anyway, and equal pieces of a task are encoded once.  Text without
white space has no such boundary.  Where a text holds a very long run of it,
the run's words are cut into blocks that Spark deals out, so that they are
encoded in parallel.  Neighbouring parts are then joined pairwise, as a tree:
a window around each join is encoded again and grows until its first and last
tokens are those that the two sides already have.  Every pair of neighbouring
tokens is then one that the vocabulary's merges keep apart, which makes the
whole equal to encoding the text at once.

Null counts as the empty text, which has no tokens.  Special strings inside a
text become their special tokens; none are added around it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.texts import byte_slices

PIECE = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
KEPT_PIECES = 400_000
#: Characters without white space from which a text is encoded in parallel, and characters in a block.
LONG_RUN = 1 << 17
BLOCK = 1 << 15


def load_tokenizer(path: str):
    """The vocabulary's tokenizer, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordParts:
    """Encodes parts of single words, in the vocabulary's own alphabet, and joins them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        settings |= {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        self.last = Tokenizer.from_str(json.dumps(settings))
        settings["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(settings))

    def encode(self, part: str, ends_word: bool) -> np.ndarray:
        """Tokens of a part; only the one that ends its word takes the vocabulary's word end."""
        return np.array((self.last if ends_word else self.inner).encode(part, add_special_tokens=False).ids, np.int32)

    def text(self, ids: np.ndarray, ends_word: bool) -> str:
        text = "".join(map(self.last.id_to_token, ids.tolist()))
        return text.removesuffix(self.suffix) if ends_word and self.suffix else text

    def join(self, left: np.ndarray, right: np.ndarray, ends_word: bool) -> np.ndarray:
        """Tokens of two neighbouring parts together."""
        reach = 4
        while True:
            a, b = left[-reach:], right[:reach]
            at_end = ends_word and len(b) == len(right)
            again = self.encode(self.text(a, False) + self.text(b, at_end), at_end)
            if (len(a) == len(left) or again[0] == a[0]) and (len(b) == len(right) or again[-1] == b[-1]):
                return np.concatenate([left[:len(left) - len(a)], again, right[len(b):]])
            reach *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Tokens of all parts of one word, joined pairwise until one is left."""
        while len(parts) > 1:
            pairs = [self.join(a, b, 2 * i + 2 == len(parts)) for i, (a, b) in enumerate(zip(parts[::2], parts[1::2]))]
            parts = pairs + parts[2 * len(pairs):]
        return parts[0]


def word_blocks(tokenizer, text: str, block: int) -> Iterator[tuple[int, str, bool]]:
    """``(special id or -1, part, ends its word)`` for all words of ``text`` in order, long words in several parts."""
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    cuts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text) if special else [text]
    for i, stretch in enumerate(cuts):
        if i % 2:
            yield special[stretch], "", True
        elif stretch:
            plain = tokenizer.normalizer.normalize_str(stretch) if tokenizer.normalizer else stretch
            words = tokenizer.pre_tokenizer.pre_tokenize_str(plain) if tokenizer.pre_tokenizer else [(plain, None)]
            for word, _ in words:
                for at in range(0, len(word), block):
                    yield -1, word[at:at + block], at + block >= len(word)


def piece_encoder(tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Function from texts to their token ids that encodes equal pieces once."""
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> pa.ListArray:
        if len(known) > KEPT_PIECES:
            known.clear()
        cut = [PIECE.findall(text) for text in texts]
        fresh = list(set().union(*cut) - known.keys())
        for at in range(0, len(fresh), 1 << 14):
            part = fresh[at:at + (1 << 14)]
            ids = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ends = [0, *accumulate(map(len, ids))]
            packed = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]).tobytes()
            known.update((piece, packed[4 * a:4 * b]) for piece, a, b in zip(part, ends, ends[1:]))
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        starts = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode


def _ids(lists: list) -> pa.Array:
    return pa.array(lists, pa.list_(pa.int32()))


def _long_texts(texts: DataFrame, tokenizer_path: str, block: int) -> DataFrame:
    """``(content, ids)`` of distinct texts ``(content, text)``: parts encoded in parallel, then joined."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in byte_slices(batches, "text", 1 << 20):
            for content, text in zip(batch.column("content").to_pylist(), batch.column("text").to_pylist()):
                group, size = [], 0
                for at, part in enumerate(word_blocks(tokenizer, text, block)):
                    group.append((content, at, *part))
                    size += len(part[1])
                    if size >= block:
                        yield _parts(group)
                        group, size = [], 0
                if group:
                    yield _parts(group)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordParts(tokenizer_path)
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("special", "part", "ends")))
            ids = [[special] if special >= 0 else words.encode(part, ends) for special, part, ends in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("content", "at", "ends")), _ids(ids)], ["content", "at", "ends", "ids"])

    def join(text: pa.Table) -> pa.Table:
        words, done, open_parts = WordParts(tokenizer_path), [], []
        text = text.sort_by("at")
        for ends, ids in zip(text.column("ends").to_pylist(), text.column("ids")):
            open_parts.append(ids.values.to_numpy())
            if ends:
                done.append(words.join_all(open_parts))
                open_parts = []
        return pa.table({"content": text.column("content").slice(0, 1), "ids": _ids([np.concatenate(done)])})

    parts = texts.mapInArrow(cut, "content string, at bigint, special int, part string, ends boolean")
    dealt = parts.repartition("content", F.floor(F.col("at") / 64))
    encoded = dealt.mapInArrow(encode, "content string, at bigint, ends boolean, ids array<int>")
    return encoded.groupBy("content").applyInArrow(join, "content string, ids array<int>")


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["content", "at", "special", "part", "ends"])


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", to: str = "ids",
           long_run: int = LONG_RUN, block: int = BLOCK) -> DataFrame:
    """``docs`` without ``text`` and with its token ids in column ``to`` (replaced if it exists).

    The order of rows may change.  Rows that repeat stay.
    """
    if text == to:
        raise ValueError("the token ids need a column of their own")
    kept = [c for c in docs.columns if c not in (text, to)]
    rows = docs.select(F.struct(*kept).alias("row") if kept else F.lit(True).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    long = F.coalesce((F.octet_length("text") >= long_run) & F.col("text").rlike(rf"(?<![^ \t\r\n])[^ \t\r\n]{{{long_run},}}"), F.lit(False))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(load_tokenizer(tokenizer_path))
        for batch in byte_slices(batches, "text", 2 << 20):
            ids = own([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids], ["row", "ids"])

    usual = rows.where(~long).mapInArrow(pieces, schema)
    content = F.sha2("text", 256).alias("content")
    runs = rows.where(long)
    parallel = _long_texts(runs.select(content, "text").dropDuplicates(["content"]), tokenizer_path, block)
    found = usual.unionByName(runs.select("row", content).join(parallel, "content").select("row", "ids"))
    return found.select(*(["row.*"] if kept else []), F.col("ids").alias(to))


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of its token ids in column ``to`` (replaced if it exists), special tokens included."""
    kept = [c for c in docs.columns if c != to]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(to, T.StringType())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // (1 << 20), prepend=0)) if len(ends) else []
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b > a:
                    part = batch.slice(a, b - a)
                    sizes = pc.fill_null(pc.list_value_length(part.column(ids)), 0).to_pylist()
                    values, stops = pc.list_flatten(part.column(ids)).to_numpy(), [0, *accumulate(sizes)]
                    own = [tokenizer.decode(values[i:j].tolist(), skip_special_tokens=False) for i, j in zip(stops, stops[1:])]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own, pa.string())], schema.names)

    return docs.select(*kept).mapInArrow(texts, schema)
