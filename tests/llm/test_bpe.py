"""Token ids against the tokenizer library's own, for whole texts and for runs encoded in parts."""

import os

import numpy as np
import pytest

from cohortmetrics.llm import bpe

# Made up for the test: long runs without white space, with odd letters, digits, marks and special strings.
RUNS = ["a" * 900, "thethe" * 150 + "1234" * 50, "née😀ß" * 120 + "<|endoftext|>" + "ing" * 200, "é" * 300 + "!?." * 90 + "it's",
        "x " + "InternationalisatioN" * 40 + " end", "<|endoftext|>" * 30]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("block", [7, 64])
def test_ids_and_texts_equal_the_librarys(spark, odd_texts, name, block):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = np.random.default_rng(block)
    made = ["".join(rng.choice(list("abetin'sé9-"), 400)) for _ in range(25)]
    texts = odd_texts + RUNS + made + RUNS[:1]
    docs = spark.createDataFrame([(i, t, [i], "x", i) for i, t in enumerate(texts)], "doc_id int, text string, ids array<int>, content string, row int")
    found = bpe.decode(bpe.encode(docs.repartition(3), path, long_run=300, block=block), path).collect()
    library = bpe.load_tokenizer(path)
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.row, row.content) == (ids, row.doc_id, "x"), texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_no_texts_give_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert bpe.decode(bpe.encode(spark.createDataFrame([], "text string"), path), path).count() == 0
