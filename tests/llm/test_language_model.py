"""The language model's recursions against sums over all state paths, and its scores against plain counts."""

from __future__ import annotations

import itertools
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoline.llm import jobs, language_model
from cargoline.llm.shingles import hashed_words


def small_model(states: int = 3, symbols: int = 4) -> language_model.LanguageModel:
    rng = np.random.default_rng(5)
    def shares(*shape):
        x = rng.random(shape)
        return x / x.sum(axis=-1, keepdims=True)
    none = np.zeros(0)
    return language_model.LanguageModel(none, none, 0, 0, 0, none, shares(states), shares(states, states), shares(states, symbols).T)


@pytest.mark.parametrize("stretch", [1, 2, 3, 256])
def test_recursions_match_all_paths(monkeypatch, stretch):
    monkeypatch.setattr(language_model, "STRETCH", stretch)
    model, texts = small_model(), [[0, 1, 2, 1, 3], [3], [2, 2, 0, 3]]
    starts, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    expected = []
    for text in texts:
        paths = {p: model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[x, k] for x, k in zip(text, p))
                 for p in itertools.product(range(3), repeat=len(text))}
        total = sum(paths.values())
        expected.append(math.log(total))
        for path, chance in paths.items():
            starts[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance / total
            for x, k in zip(text, path):
                emitted[x, k] += chance / total
    symbols, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    assert language_model.log_likelihoods(model, symbols, lengths) == pytest.approx(expected)
    for got, want in zip(language_model.expected_counts(model, symbols, lengths), (starts, moves, emitted)):
        assert got == pytest.approx(want)


def test_scores_on_the_corpus(spark, small_dir, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 2000)
    rows = jobs.language_model_job(spark, small_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(w for r in rows if not r["held_out"] for w in words(texts[r["doc_id"]]))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = words(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, 5), (2, " ", 5), (3, "new é" * 400, 5)], "doc_id long, text string, score int")
    for training in (docs.where("doc_id < 3"), docs.limit(0)):
        model, vocabulary = language_model.train_language_model(training)
        assert language_model.score_texts(docs.limit(0), model, vocabulary).count() == 0
        rows = language_model.score_texts(docs, model, vocabulary).collect()
        assert sorted(r["n_tokens"] for r in rows) == [1, 1, 3, 3, 402]
        assert all(math.isfinite(r["score"]) and r["score"] <= 1e-9 for r in rows)


def test_memory_beside_the_texts_is_bounded():
    texts = [b"word " * 4000] * 400
    model = small_model()
    symbols, lengths = np.tile([0, 1, 2, 3], 250_000), np.full(2000, 500)
    for work, most in ((lambda: hashed_words(texts), 160), (lambda: language_model.expected_counts(model, symbols, lengths), 80)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most << 20
