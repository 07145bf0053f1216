"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from playlake.llm import near_duplicates, queries
from playlake.llm.components import connected_components
from tests.conftest import data_dir

lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_force(docs, n, percent):
    sets = {i: shingle_set(t, n) for i, t in docs}
    at = {}
    for i, s in sets.items():
        for x in s:
            at.setdefault(x, []).append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for pair in {(a, b) for g in at.values() for a in g for b in g if a < b}:
        a, b = (sets[x] for x in pair)
        if 100 * len(a & b) >= percent * len(a | b):
            x, y = sorted(map(root, pair))
            parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_small_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdef", k=3))
    docs = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "one"), (5, " \n ")]
    shared = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 120))] + (shared if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 14)):
            own = base[:]
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = word()
            docs.append((len(docs), " ".join(own[rng.randint(0, 2) :])))
    df = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, component string")
    for n, percent in ((4, 85), (5, 80), (2, 60)):
        found = near_duplicates.find_near_duplicates(df, n, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(docs, n, percent)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(docs, 5, 80).items() if i == c}


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "q"), (None, None)], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(df)
    assert sorted(str((r.doc_id, r.component_id)) for r in found.collect()) == ["(3, 3)", "(3, 3)", "(None, 3)", "(None, None)", "(None, None)"]
    assert near_duplicates.drop_near_duplicates(df).count() == 3
    assert near_duplicates.find_near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 102)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 102: 100}


def test_documents_table(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()]
    found = queries.near_duplicate_groups(spark, data_dir("sf0.01"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(docs, 4, 85)
