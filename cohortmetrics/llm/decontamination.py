"""Benchmark decontamination: find training passages that contain test items.

The test items form a small BM25 index, whose scores are divided by what an
item scores against itself, so 1 means that a passage holds all of its words.
Every passage of every document is a query.  Block-max WAND retrieves all
items that reach ``least_score``: items lie in blocks of similar length, whole
blocks are skipped where the best scores of the passage's words within the
block stay below that bound, and so are items within the other blocks.  An item counts as leaked if the
passage also holds at least ``least_overlap`` of the five-word runs of both
its question and its answer.

Items are split over several indexes of bounded size if there are many, and
every document is matched with each of them.  Words are runs of letters and
digits, whatever their case.  Items of fewer than ``least_words`` words share
most of their words with many passages by chance; they count as leaked only
where the whole item occurs as one unbroken run.  Null texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.llm.texts import LETTERS_ONLY, byte_slices, shingle_hashes, utf8, word_hashes

RUN = 5
BLOCKS = 16
K1, B = 1.2, 0.75


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer is the last line, or else the last sentence; without either, all is question."""
    text = text.strip()
    cut = text.rfind("\n")
    if cut < 0:
        ends = [m.end() for m in re.finditer(r"[.?!]\s+", text)]
        cut = ends[-1] if ends else len(text)
    return text[:cut], text[cut:]


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(pa.array(texts, pa.string()))
    return word_hashes(LETTERS_ONLY[data], offsets)


class ItemIndex:
    """Inverted index of test items, shortest first, with the best score of each word in each block of items."""

    def __init__(self, items: list[tuple[object, str]], least_words: int):
        words, first = _words([text for _, text in items])
        sizes = np.diff(first)
        self.short: dict[int, dict[int, list]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < least_words)):
            run = shingle_hashes(words[first[i]:first[i + 1]], np.array([0, sizes[i]]), int(sizes[i]))[0]
            self.short.setdefault(int(sizes[i]), {}).setdefault(int(run[0]), []).append(items[i][0])
        chosen = np.argsort(sizes, kind="stable")
        chosen = chosen[sizes[chosen] >= least_words]
        self.ids = [items[i][0] for i in chosen]
        parts = [question_and_answer(items[i][1]) for i in chosen]
        self.questions = self._runs([q for q, _ in parts])
        self.answers = self._runs([a for _, a in parts])
        n, mean = len(chosen), float(sizes[chosen].mean()) if len(chosen) else 1.0
        bags = [np.unique(words[first[i]:first[i + 1]], return_counts=True) for i in chosen]
        self.terms, holding = np.unique(np.concatenate([b[0] for b in bags]), return_counts=True) if n else (
            np.zeros(0, np.uint64), np.zeros(0))
        idf = np.log(1 + (n - holding + 0.5) / (holding + 0.5))
        lists: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for item, (bag, counts) in enumerate(bags):
            at = np.searchsorted(self.terms, bag)
            score = idf[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean))
            for term, share in zip(at, score / score.sum()):
                lists[term].append((item, float(share)))
        self.items = [[i for i, _ in x] for x in lists]
        self.scores = [[s for _, s in x] for x in lists]
        self.edges = np.unique(np.linspace(0, n, min(BLOCKS, -(-n // 8)) + 1).astype(int)) if n else np.zeros(1, int)
        self.longest = [int(sizes[chosen[stop - 1]]) for stop in self.edges[1:]]
        self.best = np.zeros((len(self.longest), len(self.terms) + 1))
        for term, (held, scores) in enumerate(zip(self.items, self.scores)):
            np.maximum.at(self.best[:, term], np.searchsorted(self.edges, held, "right") - 1, scores)

    @staticmethod
    def _runs(texts: list[str]) -> list[np.ndarray]:
        runs, first = shingle_hashes(*_words(texts), RUN)
        return [np.unique(runs[a:b]) for a, b in zip(first, first[1:])]

    def search(self, terms: list[int], block: int, least: float) -> list[tuple[int, float]]:
        """All items of a block that score ``least`` or more for the distinct ``terms``."""
        found, best = [], self.best[block]
        low, high = int(self.edges[block]), int(self.edges[block + 1])
        cursors = [(self.items[t][p], p, t) for t in terms
                   if (p := bisect_left(self.items[t], low)) < len(self.items[t]) and self.items[t][p] < high]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, term in cursors:  # no item before the pivot can reach the bound
                bound += best[term]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            score, following = 0.0, []
            for item, place, term in cursors:
                held = self.items[term]
                if item <= pivot:
                    place = bisect_left(held, pivot, place)
                    if place < len(held) and held[place] == pivot:
                        score += self.scores[term][place]
                        place += 1
                if place < len(held) and held[place] < high:
                    following.append((held[place], place, term))
            if score >= least:
                found.append((pivot, score))
            cursors = following
        return found

    def whole_runs(self, words: np.ndarray, first: np.ndarray):
        """Rows that hold a short item as one run of words, in the form that ``leaks`` gives."""
        for size, items in self.short.items():
            runs, ends = shingle_hashes(words, first, size)
            places = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            rows = np.searchsorted(ends, places, "right") - 1
            for row, run in sorted(set(zip(rows.tolist(), runs[places].tolist()))):
                for item in dict.fromkeys(items[run]):
                    yield row, item, 1.0, 1.0, 1.0

    def leaks(self, words: np.ndarray, first: np.ndarray, least_score: float, least_overlap: float):
        """``(row, item, score, question overlap, answer overlap)`` of the best passage per row and item."""
        if len(words):
            yield from self.whole_runs(words, first)
        if not len(self.ids) or not len(words):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        term = np.where(self.terms[term] == words, term, len(self.terms))
        sizes = np.diff(first)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for block, step in enumerate(self.longest):  # a passage holds any item of its block whole
            passages = np.where(sizes > 0, np.maximum(1, -(-(sizes - step) // step)), 0)
            row = np.repeat(np.arange(len(sizes)), passages)
            place = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
            start = first[:-1][row] + place * step
            stop = np.minimum(start + 2 * step, first[1:][row])
            reach = np.concatenate([[0.0], np.cumsum(self.best[block][term])])
            for p in np.flatnonzero(reach[stop] - reach[start] >= least_score - 1e-9):
                own = np.unique(term[start[p]:stop[p]])
                hits = self.search(own[own < len(self.terms)].tolist(), block, least_score) if (
                    self.best[block][own].sum() >= least_score) else []
                if not hits:
                    continue
                inside = words[start[p]:stop[p]]
                runs = shingle_hashes(inside, np.array([0, len(inside)]), RUN)[0]
                for item, score in hits:
                    question, answer = (self._share(x[item], runs, inside) for x in (self.questions, self.answers))
                    if min(question, answer) >= least_overlap:
                        key = (int(row[p]), item)
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        for (r, item), values in sorted(best.items()):
            yield r, self.ids[item], *values

    @staticmethod
    def _share(wanted: np.ndarray, runs: np.ndarray, words: np.ndarray) -> float:
        """Share of ``wanted`` runs among ``runs``; a part of under five words has one run, made of fewer words."""
        if not len(wanted):
            return 1.0
        if len(wanted) == 1 and wanted[0] not in runs:
            for size in range(1, RUN):
                if wanted[0] in shingle_hashes(words, np.array([0, len(words)]), size)[0]:
                    return 1.0
        return float(np.isin(wanted, runs).mean())


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", least_score: float = 0.6, least_overlap: float = 0.8, least_words: int = 8,
    items_per_index: int = 50_000,
) -> DataFrame:
    """``(key, item_id, score, question_overlap, answer_overlap)`` for each document row and item leaked into it."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField(item_key, items.schema[item_key].dataType)]
                          + [T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap")])
    tests = items.where(F.col(item_text).isNotNull()).select(item_key, item_text).distinct()
    parts = max(1, -(-tests.count() // items_per_index))

    def matched(part: int) -> DataFrame:
        own = tests.where(F.pmod(F.xxhash64(item_text), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, own), key=str), least_words))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in byte_slices(batches, text, 4 << 20):
                data, offsets = utf8(batch.column(text))
                words = word_hashes(LETTERS_ONLY[data], offsets)
                found = list(index.value.leaks(*words, least_score, least_overlap))
                if found:
                    rows, *others = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(rows)), *(pa.array(x, type=k) for x, k in zip(
                            others, [items_type, *[pa.float64()] * 3]))], schema.names)

        return docs.select(key, text).mapInArrow(search, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    items_type = to_arrow_type(items.schema[item_key].dataType)
    return reduce(DataFrame.unionByName, [matched(part) for part in range(parts)])
