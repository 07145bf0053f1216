"""Decontamination against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from playlake.llm import decontaminate, queries
from tests.conftest import data_dir

lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def brute_force(docs, items, window=10):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc_id] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


@pytest.mark.parametrize("block", [decontaminate.BLOCK_BYTES, 60])
def test_small_rows(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(2)
    text = lambda n, kinds="ab": " ".join(rng.choices(kinds, k=n))
    items = [(1, text(14)), (2, "One"), (3, "b a"), (4, None), (5, ""), (None, text(12)), (7, text(11)), (7, text(11)), (8, "é! x-y 9")]
    docs = [(i, text(rng.randint(0, 40), "aab")) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "ONE"), (103, "z é x y 9"), (104, "a b " * 20_000), (105, "?!"), (106, items[0][1]), (107, items[0][1])]
    docs = [*docs, *((200 + i, text(30, "cdefgh")) for i in range(20))]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(df, bench).collect()
    got = {r.doc_id: (r.n_words, sum(r.hit_spans[1::2]) - sum(r.hit_spans[::2]), r.found_items) for r in found}
    want = brute_force(docs, items)
    assert got == want
    clean = decontaminate.drop_contaminated(df, bench)
    assert clean.columns == df.columns and {r.doc_id for r in clean.collect()} == {i for i, x in want.items() if not x[1]}
    assert decontaminate.find_contamination(df.limit(0), bench).count() == 0
    assert decontaminate.drop_contaminated(df, bench.limit(0)).count() == len(docs)


def test_longest_match(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = [(1, "x y " + " ".join(f"w{i}" for i in range(5, 30)) + " w1 w2"), (2, item), (3, "w1 w2 w3")]
    found = decontaminate.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.longest_match, r.longest_match_start) for r in found.collect()} == {1: (25, 2), 2: (40, 0), 3: (0, None)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents_table(spark, scale):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").select(key, "text").collect()]
    want = brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
    rows = queries.contaminated_documents(spark, data_dir(scale)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows} == {i: (n, h, len(x)) for i, (n, h, x) in want.items()}
    assert any(r.contaminated for r in rows)
