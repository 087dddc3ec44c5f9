"""Corpus operators against slow, direct versions of what they compute, on random small tables."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmetrics.llm import decontamination, fingerprints, language_id, language_model, line_dedup, secret_scan, source_mixing
from cohortmetrics.llm.storage import stored

VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def run_of(text, at, allowed):
    end = at
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def assignment(text, at):
    """End and value length of an assignment to a secret name that begins at ``at``."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at:at + len(name)].lower() == name:
            i = at + len(name)
            i += text[i:i + 1] in ("'", '"')
            i = run_of(text, i, " ")
            if text[i:i + 1] not in (":", "="):
                return None
            i = run_of(text, i + 1, " ")
            i += text[i:i + 1] in ("'", '"')
            end = run_of(text, i, VALUE)
            return (end, end - i) if end > i else None
    return None


def secrets(text):
    found, at = [], 0
    while at < len(text):
        hit = assignment(text, at)
        if hit and hit[1] >= 6:
            found.append((at, 0, "assign", hit[0]))
        at = hit[0] if hit else at + 1
    at = 0
    while at < len(text):
        end = run_of(text, at + 4, set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")) if text[at:at + 4] == "AKIA" else at
        if end - at >= 20:
            found.append((at, 1, "access", end))
        at = end if end > at + 4 else at + 1
    at = 0
    while at < len(text):
        end = run_of(text, at, set("0123456789abcdef"))
        if end - at >= 24:
            found.append((at, 2, "hex", end))
        at = max(end, at + 1)
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_a_scan_by_hand(spark, tmp_path):
    # Invented credentials, made of random pieces.
    pieces = ["password", "Passwd", "TOKEN", "secret", "api_key", "ApiKey", " ", "  ", "'", '"', ":", "=", "AKIA", "ABCD1234EFGH", "Z9", "0a1b2c3d",
              "deadbeef", "é", "\n", "x", "abc", "ſecret", "toKen"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind in secret_scan.BASE_KINDS]
           for r in secret_scan.scan_versions(docs, str(tmp_path / "ledger")).collect()}
    assert got == {i: secrets(t) for i, t in enumerate(texts)}
    assert {kind for spans in got.values() for kind, *_ in spans} == {"assign", "access", "hex"}


def test_lines_go_by_the_ratio_alone(spark):
    rng = random.Random(2)
    lines = ["menu", " menu ", "", "footer", *(f"line {k}" for k in range(12))]
    rows = [(i, rng.choice(["a", "b", "b", "b", None, ""]), "\n".join(rng.choices(lines, k=rng.randint(0, 5)))) for i in range(60)] + [(60, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, ratio=0.2, least_pages=2).collect()}
    sites = {}
    for _, site, text in rows:
        if text is not None:
            sites.setdefault(site or "", set()).add(text)

    def stays(site, line):
        holding = sum(line.strip(" ") in [x.strip(" ") for x in page.split("\n")] for page in sites[site or ""])
        return not line.strip(" ") or holding < 2 or holding <= 0.2 * len(sites[site or ""])

    expected = {i: None if text is None else "\n".join(x for x in text.split("\n") if stays(site, x)) for i, site, text in rows}
    assert got == expected and any(got[i] != text for i, _, text in rows)


def test_language_scores_equal_averaged_subwords(spark, odd_docs, odd_texts):
    rng = np.random.default_rng(8)
    model = language_id.LanguageModel(["en", "fr", "de"], rng.normal(0, 3, (1 << language_id.ROW_BITS, 3)), rng.normal(0, 1, 3), 1.7)
    got = {r.doc_id: r for r in language_id.identify(odd_docs, model).collect()}
    for i, text in enumerate(odd_texts):
        plain = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in (text or "").lower().encode())
        found = []
        for size, factor in language_id.SUBWORDS:
            for at in range(len(plain) + 3 - size):
                piece = (b" " + plain + b" ")[at:at + size]
                if 32 not in piece[1:-1]:
                    found.append(int.from_bytes(piece, "little") * factor % 2**32 >> 32 - language_id.ROW_BITS)
        if not re.search(r"[^\W\d_]", text or ""):
            assert (got[i].lang_pred, got[i].score) == ("und", 0)
            continue
        p = language_id.softmax((model.scores[found].mean(0) + model.bias) / 1.7)
        assert got[i].lang_pred == model.labels[p.argmax()] and got[i].score == pytest.approx(p.max())


def test_interpolated_scores_equal_direct_counts(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{min(int(rng.expovariate(0.3)), 40)}" for _ in range(rng.randint(0, 30))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = F.col("doc_id") % 4 == 0
    model = language_model.learn(stored(language_model.corpus_counts(docs, "doc_id", "text", held_out), "counts"))
    assert np.allclose(model.weights.sum(1), 1)
    streams = [[None, *t.split(), "<end>"] for t in texts]
    learned = [s for i, s in enumerate(streams) if i % 4]
    words = Counter(w for s in learned for w in s[1:])
    contexts = words + Counter({None: len(learned)})
    pairs = Counter(p for s in learned for p in zip(s, s[1:]))
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))

    def mixed(before, word, less=0):
        """Estimates of a token by its pair, alone and uniformly, with ``less`` occurrences left out."""
        return np.array([(pairs[before, word] - less) / max(contexts[before] - less, 1), (words[word] - less) / max(model.tokens - less, 1),
                         1 / (model.distinct + 1)])

    bucket = lambda n: n.bit_length()
    got = {r.doc_id: r.score for r in language_model.score(docs, held_out).collect()}
    for i, s in enumerate(streams):
        assert got[i] == pytest.approx(sum(math.log10(model.weights[bucket(contexts[a])] @ mixed(a, b)) for a, b in zip(s, s[1:])))

    # The weights must predict left-out tokens about as well as those learned from every single token.
    tokens = [(bucket(contexts[a] - 1), mixed(a, b, 1)) for s in learned for a, b in zip(s, s[1:])]
    buckets, estimates = np.array([b for b, _ in tokens]), np.array([e for _, e in tokens])
    weights = np.tile([0.4, 0.4, 0.2], (len(model.weights), 1))
    for _ in range(200):
        parts = weights[buckets] * estimates
        parts /= parts.sum(1, keepdims=True)
        for b in set(buckets.tolist()):
            weights[b] = parts[buckets == b].mean(0)
    fit = lambda w: np.log((w[buckets] * estimates).sum(1)).mean()
    assert fit(model.weights) == pytest.approx(fit(weights), abs=0.01)


def test_block_max_search_finds_what_scoring_every_item_finds():
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"t{k}" for k in np.minimum(rng.exponential(40, n).astype(int), 300))
    items = [(k, text(int(rng.integers(8, 60)))) for k in range(150)]
    index = decontamination.ItemIndex(items, 8)
    scores = np.zeros((len(index.ids), len(index.terms)))
    for term, (held, own) in enumerate(zip(index.items, index.scores)):
        scores[held, term] = own
    assert np.allclose(scores.sum(1), 1)
    hits = 0
    for _ in range(300):
        # A passage holds part of some item among other words.
        words = [*items[rng.integers(150)][1].split()[:int(rng.integers(1, 60))], *text(20).split()]
        hashes = np.unique(decontamination._words([" ".join(words)])[0])
        terms = np.flatnonzero(np.isin(index.terms, hashes)).tolist()
        for least in (0.3, 0.6, 0.9):
            found = {item: score for block in range(len(index.longest)) for item, score in index.search(terms, block, least - 1e-9)}
            every = scores[:, terms].sum(1)
            assert found == pytest.approx({i: every[i] for i in np.flatnonzero(every >= least - 1e-9).tolist()})
            hits += len(found)
    assert hits > 300


def test_mixing_rates_equal_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    q = rng.dirichlet([0.7, 0.7, 0.7], 200)
    tokens = rng.integers(50, 500, 200)
    model = source_mixing.DomainModel(["good", "fair", "poor"], np.zeros((1, 3)), np.zeros(3))
    share = np.array([0.4, 0.35, 0.25])
    members = stored(spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, q)], "tokens long, membership array<double>"), "members")
    got = source_mixing.solve_steps(members, model, dict(zip(model.domains, share)), most=200, tolerance=1e-4, own_tolerance=1e-4)
    rates = source_mixing.rates_after(got, q, np.zeros(3, bool))
    # No rate reaches 0 here, so the steps add up to the solution of the normal equations.
    missing = share * tokens.sum() - tokens @ q
    direct = 1 + q @ np.linalg.solve((q * tokens[:, None]).T @ q, missing)
    assert direct.min() > 0 and rates == pytest.approx(direct, abs=2e-3)


def test_fingerprints_equal_trees_built_by_hand(odd_docs, odd_texts):
    digest = lambda text, n=64: hashlib.sha256(text.encode()).hexdigest()[:n]

    def tree(text):
        sections = []
        for section in text.split("\n\n"):
            pieces = [x for line in re.findall(r"[^\n]*\n|[^\n]+", section) for x in (line[i:i + 64] for i in range(0, len(line), 64))]
            joined = ".".join(digest(p, 12) for p in pieces)
            sections.append(f"{digest(joined, 16)}:{joined}")
        return " ".join([digest(" ".join(sections)), *sections])

    def likeness(a, b):
        mine, other = (set(re.findall(r"(?<=[:.])[0-9a-f]{12}", x)) for x in (a, b))
        return 1.0 if a == b else min(2 * len(mine & other) / max(len(mine) + len(other), 1), 0.999999)

    got = sorted(fingerprints.compare_with_edits(odd_docs).collect())
    marks = [tree(t or "") for t in odd_texts]
    for i, row in enumerate(got):
        assert (row.fingerprint, row.edited_fingerprint) == (marks[i], tree(row.edited))
        assert row.near_edited == pytest.approx(likeness(marks[i], tree(row.edited)))
        assert row.near_next == pytest.approx(likeness(marks[i], marks[(i + 1) % len(marks)]))
