"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from playlake.llm import spelling
from tests.conftest import data_dir


def is_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def plain_groups(texts, min_length=6, min_count=5, ratio=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-z\\u00C0-\\u00FF]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    by_length = {}
    for w in words:
        by_length.setdefault(len(w), []).append(w)
    near = {w: [x for k in (-1, 0, 1) for x in by_length.get(len(w) + k, ()) if is_edit(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in near.items() if found}
    forms = {w: x for w, x in best.items() if words[x] >= ratio * words[w]}
    def root(w):
        while w in forms:
            w = forms[w]
        return w
    return sorted((w, forms.get(w, ""), root(w), n, len(near[w]), words.get(forms.get(w), 0)) for w, n in words.items())


def rows_of(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


ODD_TEXTS = [
    None, "", "...", "Straße STRASSE straße ×÷× Œuvre naïve—naïveté", "a" * 300 + " " + "a" * 301, "İstanbul ſtreet K",
    *["aaaaaa aaaaab aaaaaab abaaaa ÀÀÀÀÀÀ àààààà ÀÀÀÀÀà"] * 6, *["letters LETTERS Letters letter5 lettres"] * 80, *["lettess lettes"] * 40, *["lettesa"] * 6,
    *["a" * 300 + " " + "a" * 301 + " " + "a" * 299 + "b"] * 9,
]


@pytest.mark.parametrize("cell", [5000, 3])
def test_odd_texts_with_clashing_columns(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    df = spark.createDataFrame([(t, "x", 1) for t in ODD_TEXTS], "text string, word string, n int")
    want = plain_groups(ODD_TEXTS)
    assert any(form and root != form for _, form, root, *_ in want)
    assert rows_of(spelling.group_spellings(df)) == want
    assert spelling.group_spellings(df.limit(0)).collect() == []


def test_cells_lose_no_pair(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words = sorted({"".join(rng.choice(list("abcdé"), rng.integers(6, 9))) for _ in range(1500)})
    df = spark.createDataFrame([(w, 5 + i % 7) for i, w in enumerate(words)], "word string, n long")
    for cell in (40, 5000):
        monkeypatch.setattr(spelling, "CELL", cell)
        found = {r.word: r.n_near for r in spelling.count_near_words(df).collect()}
        assert found == {w: sum(is_edit(w, x) for x in words) for w in words}


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PART", 5)
    text = "one twothree  four,five sixseveneight nine "
    assert [w.decode() for part in spelling.words_of(text) for w in part] == re.findall("[a-z]+", text)


def test_documents_table(spark):
    for scale in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
        assert rows_of(spelling.group_spellings(docs)) == plain_groups([r.text for r in docs.select("text").collect()])
