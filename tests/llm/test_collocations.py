"""Phrase scores against a count of every phrase in plain Python."""

import re
from collections import Counter

import numpy as np

from cohortmetrics.llm import collocations


def expected(rows, least, most_words, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inside = {(p[0], *p[i:j]) for p, n in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n >= counts[(p[0], *p[i:j])]}
    out = []
    for p, a in candidates.items():
        if p not in inside:
            score, k = min((1000 * a * totals[p[0]] // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1))
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(p[0], *p[k + 1:])], totals[p[0]]))
    ranked = []
    for lang in sorted({x[0] for x in out}):
        ranked += [(lang, i + 1, x[3].decode(), -x[2], x[4], x[5], x[6], -x[1]) for i, x in enumerate(sorted(x for x in out if x[0] == lang)[:top])]
    return ranked


def test_phrases_equal_a_plain_count(spark, odd_texts):
    rng = np.random.default_rng(2)
    words = ["the", "The", "née", "of", "New", "York", "a.b", "city,", "x\ny", "😀", "state", "in\tthe"]
    made = [" ".join(rng.choice(words, rng.integers(0, 40))) + " new york city of light!" * (i % 3) for i in range(80)]
    rows = [(t, None) for t in odd_texts] + [(t, ("en", "fr", None, "und")[i % 4]) for i, t in enumerate(made)]
    docs = spark.createDataFrame([(*r, 1, 2, "k") for r in rows], "text string, lang string, n int, rank int, key string").repartition(3)
    want = expected(rows, 3, 5, 50)
    assert len(want) > 60 and max(len(w[2].split()) for w in want) == 5
    assert sorted(map(tuple, collocations.collocations(docs, least=3, top=50).collect())) == want
    few_ranks = collocations.collocations(docs, least=3, top=50, ranks=5)  # most phrases then have none
    assert sorted(map(tuple, few_ranks.collect())) == want


def test_tiles_count_every_pair(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.integers(0, [[30], [5000]], (2, 20_000)).ravel() for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for least in (1, 5000, 10**9):
        monkeypatch.setattr(collocations, "DENSE_PAIRS", least)
        address, n = collocations.tile_counts(left, right)
        assert len(address) == len(want) and dict(zip((divmod(a, collocations.RANKS) for a in address.tolist()), n.tolist())) == want


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
