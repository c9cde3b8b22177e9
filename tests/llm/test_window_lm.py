"""Document scores against the definition of the model, written out word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimlens.llm import window_lm


def plain_score(network, counts, text):
    """Summed log-probability of a text's words, one softmax at a time."""
    words = [int(i) for i in window_lm.word_ids((text or "").encode().lower().split())]

    def vector(table, word):
        a, b = word & (window_lm.ROWS - 1), (word >> 32) & (window_lm.ROWS - 1)
        return network.tables[table][a].astype(float) + network.tables[table][b]

    total = 0.0
    for i, word in enumerate(words):
        before = words[i - 1] if i else 0
        after = words[i + 1] if i + 1 < len(words) else 0
        hidden = np.tanh(vector(0, before) + vector(1, after))
        others = {int(w): float(u + hidden @ vector(2, int(w)) * n / (n + 2)) for w, n, u in zip(network.words, network.counts, network.weights, strict=True)}
        n = counts.get(word, 0)
        own = hidden @ vector(2, word) * n / (n + 2) + np.log((n + 1) / network.total)
        mass = sum(np.exp(v) for v in others.values()) + (0 if word in others else np.exp(own))
        total += min(own - np.log(mass), 0)
    return len(words), total


@pytest.mark.parametrize("known", [0, 20, window_lm.KNOWN_WORDS])
def test_scores_follow_the_definition(spark, monkeypatch, known):
    monkeypatch.setattr(window_lm, "KNOWN_WORDS", known)
    monkeypatch.setattr(window_lm, "FREQUENT", 10)
    monkeypatch.setattr(window_lm, "SAMPLED", 5)
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    model = window_lm.train(docs)
    counts = {r.word: r.n for r in model.counts.collect()}
    unseen = [*texts[:20], texts[0], None, "", " \n", "new words only", "W1", f"{texts[3]} new {texts[4]}", "w1 " * 5000]
    rows = [(i // 3, text, "x") for i, text in enumerate(unseen)]
    found = window_lm.score(spark.createDataFrame(rows, "doc_id long, text string, rare string").repartition(2), model)
    expected = sorted((i, *plain_score(model.network, counts, text)) for i, text, _ in rows)
    actual = sorted((r.doc_id, r.n_tokens, r.log_likelihood) for r in found.collect())
    assert [a[:2] for a in actual] == [e[:2] for e in expected]
    assert np.allclose([a[2] for a in actual], [e[2] for e in expected], rtol=1e-4, atol=1e-3)


def test_every_word_of_a_large_corpus_is_trained_on(spark):
    """Made-up texts: what follows each rare word moves that word's row, though most words are fillers."""
    docs = spark.createDataFrame([(i, "filler " * 2500 + f"rare{i} end") for i in range(120)], "doc_id long, text string")
    tables = window_lm.train(docs).network.tables
    start = np.random.default_rng(0).normal(0, 0.1, tables.shape).astype(np.float32)
    rare = window_lm.word_ids([f"rare{i}".encode() for i in range(120)])
    assert (tables[0] != start[0])[rare & (window_lm.ROWS - 1)].any(axis=1).all()


def test_each_training_task_has_enough_words(spark, monkeypatch):
    """Every task passes on the changes of whole tables, so a round must not be cut into many small tasks."""
    monkeypatch.setattr(window_lm, "LEAST_BATCHES", 1)
    monkeypatch.setattr(window_lm, "LEAST_WORDS_PER_TASK", 2000)
    tasks = []

    def one_round(part, model, rate, passes):
        tasks.append(part.rdd.getNumPartitions())
        return model.network.tables

    monkeypatch.setattr(window_lm, "_round", one_round)
    docs = spark.createDataFrame([(i, "some words " * 50) for i in range(120)], "doc_id long, text string").repartition(12)
    window_lm.train(docs)
    assert tasks == [2, 2, 2]


def test_repeated_rows_learn_the_sum_of_their_gradients():
    rng = np.random.default_rng(3)
    ids = rng.integers(1, 40, 500) * 0x100000001 + (rng.integers(0, 5, 500) << 32)
    gradient = rng.normal(size=(500, window_lm.SIZE)).astype(np.float32)
    table, squares = np.zeros((window_lm.ROWS, window_lm.SIZE), np.float32), np.ones((window_lm.ROWS, window_lm.SIZE), np.float32)
    window_lm._learn(table, squares, ids, gradient, 0.1)
    total = np.zeros(table.shape)
    for rows in window_lm._rows(ids):
        np.add.at(total, rows, gradient)
    seen = 1 + total**2
    assert np.allclose(squares, seen, rtol=1e-4)
    assert np.allclose(table, -0.1 * total / np.sqrt(seen), atol=1e-5)
