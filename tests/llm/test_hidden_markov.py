"""The hidden Markov model against sums over all state paths, and word counts against a plain count."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import hidden_markov, queries
from tests.conftest import data_dir

lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def paths(sequence, model):
    """Every state path of a sequence with its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.emits[sequence[0], path[0]]
        for t in range(1, len(sequence)):
            p *= model.moves[path[t - 1], path[t]] * model.emits[sequence[t], path[t]]
        yield path, p


@pytest.fixture
def model():
    rng = np.random.default_rng(3)
    part = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    return hidden_markov.Model(part(3), part(3, 3), part(3, 5).T)


SEQUENCES = [np.array(x, np.uint16) for x in ([0, 1, 4], [2], [3, 3, 1, 0, 2, 2, 4, 1], [1, 0])]


def test_scores_sum_over_all_paths(model):
    want = [math.log10(sum(p for _, p in paths(s, model))) for s in SEQUENCES]
    assert np.allclose(hidden_markov.log_likelihoods(SEQUENCES, model), want)


@pytest.mark.parametrize("run,held", [(1024, 1 << 19), (1, 3), (2, 4), (3, 100)])
def test_expected_counts_weigh_all_paths(model, monkeypatch, run, held):
    monkeypatch.setattr(hidden_markov, "RUN", run)
    monkeypatch.setattr(hidden_markov, "HELD", held)
    starts, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s in SEQUENCES:
        total = sum(p for _, p in paths(s, model))
        for path, p in paths(s, model):
            starts[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for x, k in zip(s, path, strict=True):
                emits[x, k] += p / total
    for got, want in zip(hidden_markov.expected_counts(SEQUENCES, model), (starts, moves, emits), strict=True):
        assert np.allclose(got, want)


def brute_force_base(docs):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), ""] for i, t, _ in docs}
    counts = Counter(x for i, _, train in docs if train for x in tokens[i])
    total, unit = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {i: (len(x), sum(w in counts for w in x), total, sum(math.log10((counts[w] + 0.1) / unit) for w in x)) for i, x in tokens.items()}


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COUNT_SHARE", 20)
    docs = [(1, "a b a c A", True), (2, None, True), (3, "", False), (4, "a new new word", False), (5, "b " * 3000, True), (6, "é É ß", True), (7, " \t\n", None)]
    df = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, train boolean, score double")
    found = {r.doc_id: r for r in hidden_markov.score_texts(df, "train", rounds=2, states=2).collect()}
    for i, (n, known, total, base) in brute_force_base(docs).items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    nothing = hidden_markov.score_texts(df.withColumn("train", F.lit(False)), "train", rounds=1, states=2)
    assert nothing.count() == len(docs) and hidden_markov.score_texts(df.limit(0), "train", rounds=1).count() == 0


def test_probabilities_of_all_one_word_texts_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COUNT_SHARE", 6)
    monkeypatch.setattr(hidden_markov, "SHARED", 1)
    words = ["a", "a", "a", "b", "c", "d", None]
    seen = [(i, w, True) for i, w in enumerate(words)]
    df = spark.createDataFrame([*seen, (10, "unseen", False)], "doc_id long, text string, train boolean")
    found = {r.doc_id: r.score for r in hidden_markov.score_texts(df, "train", rounds=1, states=1).collect()}
    end = 10 ** found[6]  # with one state tokens are independent
    assert math.isclose(end + sum(10 ** found[i] / end for i in (0, 3, 4, 5, 10)), 1, rel_tol=1e-6)


def test_states_tell_rare_words_apart(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COUNT_SHARE", 50)
    rng = np.random.default_rng(5)
    topics = {"a": [f"a{i}" for i in range(6)], "b": [f"b{i}" for i in range(6)]}
    text = lambda topic, *more: " ".join([*rng.choice(topics[topic], 30), *more, *rng.choice(topics[topic], 30)])
    rows = [(i, text("ab"[i % 2], *["rare" + "ab"[i % 2]] * (i < 40)), True) for i in range(200)]
    ends = {t: text(t, "{}") for t in "ab"}
    asked = [(1000 + k, ends[t].format(f"rare{r}"), False) for k, (t, r) in enumerate(itertools.product("ab", "ab"))]
    df = spark.createDataFrame(rows + asked, "doc_id long, text string, train boolean")
    aa, ab, ba, bb = (r.score for r in sorted(hidden_markov.score_texts(df, "train", states=4).collect()) if r.doc_id >= 1000)
    assert aa > ab + 0.5 and bb > ba + 0.5


def test_held_out_documents_score_above_word_counts(spark):
    docs = [(r.doc_id, r.text, crc32(str(r.doc_id).encode()) % 10 != 0) for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()]
    want = brute_force_base(docs)
    rows = queries.document_scores(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(docs) and all(math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9) and r.n_known == want[r.doc_id][1] for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) and sum(r.score > r.base_score for r in held_out) > 0.8 * len(held_out)
