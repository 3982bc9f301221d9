"""The recurrent model's gradients and probabilities, and document scores against plain counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from brasserie.llm.likelihood import fit, score_texts
from brasserie.llm.recurrent import RecurrentModel


def small_model() -> RecurrentModel:
    model = RecurrentModel.new(np.array([5.0, 3, 2, 2, 1, 1, 1]), 4, 3, 4, np.float64)
    rng = np.random.default_rng(0)
    for w in model.weights:
        w += rng.normal(0, 0.3, w.shape) * (w > -100)
    return model


def test_gradients_match_differences():
    model, rng = small_model(), np.random.default_rng(1)
    window = rng.integers(0, 7, (6, 3)), rng.integers(0, 7, (6, 3)), rng.normal(0, 1, (3, 4))
    grads = model.gradients(*window)[1]
    for w, g in zip(model.weights, grads, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        middle, w[at] = w[at], w[at] + 1e-5
        above = model.gradients(*window)[0]
        w[at] = middle - 1e-5
        below, w[at] = model.gradients(*window)[0], middle
        assert (above - below) / 2e-5 == pytest.approx(g[at], abs=1e-5)


def test_probabilities_sum_to_one():
    model = small_model()
    states = np.repeat(np.random.default_rng(2).normal(0, 1, (1, 4)), 8, axis=0)
    assert np.exp(model.log_probability(states, np.array([0, 1, 2, 3, 4, 5, 6, 9]))).sum() == pytest.approx(1, abs=1e-6)


def test_scores(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Red", "green", "blue"] if i % 2 else ["un", "deux", "trois"], k=40)) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, "unseen words É"), (903, "red")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    out = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 150"), vocabulary=64, members=8).collect()}
    counts = Counter(w for t in texts[:150] for w in t.lower().split())
    counts["<end>"] = 150
    n, v = sum(counts.values()), len(counts)
    for i, text in rows + odd:
        tokens = [*(text or "").replace("R", "r").split(), "<end>"]
        assert out[i].n_tokens == len(tokens) and out[i].train_tokens == n
        assert out[i].n_known == sum(counts[t] > 0 for t in tokens)
        assert out[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    late = range(150, 200)
    assert sum(out[i].score for i in late) > sum(out[i].base_score for i in late)
    assert all(r.score < 0 for r in out.values())
    assert score_texts(docs.where("false"), docs).isEmpty()
    assert score_texts(docs, docs.where("false")).count() == docs.count()


def test_every_text_trains_the_network(spark):
    # One long text: its only "b" is far behind the first words.
    texts = [("x", "a " * 5000 + "b"), *((str(i), "a a") for i in range(1500))]
    ids = {b"a": 1, b"b": 2}
    tokens = 5002 + 3 * 1500
    docs = spark.createDataFrame(texts, "doc_id string, text string").coalesce(1)
    start = RecurrentModel.new(np.array([1501.0, 8000, 1]), 1, 3, 4)
    with_b = fit(start, docs, ids, tokens, rounds=1)
    without = fit(start, docs.replace("a " * 5000 + "b", "a " * 5000 + "a", "text"), ids, tokens, rounds=1)
    assert with_b.word_bias[0, 2] > without.word_bias[0, 2]
