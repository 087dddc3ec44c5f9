"""Token counts of whole texts, in Arrow batches that return lengths only.

Texts are cut at safe boundaries: a cut before white space that follows other
text never changes the tokens, because the pre-tokenizers of the supported
``.json`` files start a new piece there.  Equal pieces of a task are encoded
once, in batches of bounded bytes, and a text's count is the sum over its
pieces, so one very long text needs no more memory than many short ones.
SentencePiece models have no such boundary and get whole texts.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.texts import byte_slices

PIECE = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
KEPT_PIECES = 400_000
BATCH_CHARS = 1 << 18


def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Function from texts to their numbers of tokens, for a ``.json`` vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}

    def learn(pieces: list[str]) -> None:
        batch, chars = [], 0
        for piece in pieces:
            batch.append(piece)
            chars += len(piece)
            if chars >= BATCH_CHARS:
                known.update(zip(batch, map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
                batch, chars = [], 0
        if batch:
            known.update(zip(batch, map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))))

    def count(texts: list[str]) -> list[int]:
        if len(known) > KEPT_PIECES:
            known.clear()
        cut = [PIECE.findall(text) for text in texts]
        learn(list(set().union(*cut) - known.keys()))
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]

    return count


def model_counter(path: str) -> Callable[[list[str]], list[int]]:
    """The same for a SentencePiece ``.model``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text`` and with the number of tokens in column ``to`` (replaced if it exists)."""
    if text == to:
        raise ValueError("the count needs a column of its own")
    kept = [c for c in docs.columns if c not in (text, to)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(to, T.LongType(), False)])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = (model_counter if tokenizer_path.endswith(".model") else piece_counter)(tokenizer_path)
        for batch in byte_slices(batches, text, 2 << 20):
            n = count([x or "" for x in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(n, pa.int64())], [*kept, to])

    return docs.select(*kept, F.col(text)).mapInArrow(lengths, schema)
