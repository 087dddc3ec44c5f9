"""Which scores of the language model are rejected."""

import numpy as np
import pyarrow as pa
import pytest

from cohortmetrics.llm import language_id
from cohortmetrics.llm.texts import utf8


def bound(logits, right):
    model = language_id.LanguageModel(["en", "fr"], np.zeros((1, 2)), np.zeros(2))
    language_id.calibrate(model, np.stack([logits, np.zeros(len(logits))], 1), np.where(right, 0, 1), 0.9)
    scores = 1 / (1 + np.exp(-np.asarray(logits) / model.temperature))
    return (scores >= model.reject_below).mean()


def test_wrong_labels_at_all_scores_reject_almost_nothing():
    rng = np.random.default_rng(5)
    words = {"en": ["the", "and", "with", "house", "water", "think"], "fr": ["les", "avec", "maison", "pour", "penser", "eau"]}
    truth = rng.choice(["en", "fr"], 1000)
    texts = [" ".join(rng.choice(words[k], 12)) for k in truth]
    # Made up for the test: one label in thirty is wrong.
    wrong = rng.random(1000) < 1 / 30
    model = language_id.train([language_id.subword_counts(t) for t in texts], np.where(wrong, np.where(truth == "en", "fr", "en"), truth).tolist())
    scores = model.probabilities(*utf8(pa.array(texts))).max(1)
    assert (scores >= model.reject_below).mean() > 0.95


def test_scores_at_which_predictions_fail_are_rejected():
    right = (np.arange(1000) < 800) | (np.arange(1000) % 2 == 0)
    assert bound(np.linspace(8, 0.1, 1000), right) == pytest.approx(0.8, abs=0.01)
