"""Removal of repeated passages against a look at every string of every document."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import queries, suffix_dedup
from tests.conftest import data_dir


def brute_force(docs, length=50):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, t in texts:
        for a in range(len(t) - length + 1):
            s = t[a : a + length]
            first[s] = min(first.get(s, i), i)
    out = {}
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[a : a + length] = True
        kept = np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes()
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def result(rows):
    return {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.removed) // 2, hashlib.sha256(r.kept).hexdigest()) for r in rows}


@pytest.mark.parametrize(("held", "kinds"), [(suffix_dedup.HELD, suffix_dedup.KINDS), (5, suffix_dedup.KINDS), (suffix_dedup.HELD, 2), (5, 4)])
def test_small_rows(spark, monkeypatch, held, kinds):
    monkeypatch.setattr(suffix_dedup, "HELD", held)
    monkeypatch.setattr(suffix_dedup, "KINDS", kinds)
    rng = random.Random(6)
    text = lambda n, kinds="abcdefghij é": "".join(rng.choices(kinds, k=n))
    shared = [text(n) for n in (49, 50, 51, 60, 90, 200)]
    docs = [(0, None), (1, ""), (2, "a" * 49), (3, "a" * 50), (4, "a" * 500), (5, "ab" * 200), (6, "ba" * 100 + "x")]
    for i in range(7, 80):
        docs.append((i, "".join(rng.choice(shared + [text(rng.randint(0, 80))] * 4) for _ in range(rng.randint(1, 6)))))
    for i in range(80, 100):  # near copies: one byte differs here and there
        own = list(docs[rng.randint(60, 70)][1])
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = "#"
        docs.append((i, "".join(own)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, kept int").repartition(5)
    assert result(suffix_dedup.remove_repeated_passages(df).collect()) == brute_force(docs)


def test_common_line_in_ever_new_surroundings(spark, monkeypatch):
    rng, line = random.Random(3), "This made-up line stands in each of the documents, whatever is around it."
    text = lambda: "".join(rng.choices("abcdefghij ", k=70))
    docs = [(i, text() + line + text()) for i in range(2000)]
    compare = suffix_dedup._compare_sent

    def counted(table):
        sent = table.filter(table.column("bytes").is_valid())
        if len(sent):  # few passages wait for the others of their anchor
            assert np.unique(suffix_dedup._unpacked(sent.column("passages"), 5)[0], return_counts=True)[1].max() <= suffix_dedup.KINDS
        return compare(table)

    monkeypatch.setattr(suffix_dedup, "_compare_sent", counted)
    found = suffix_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert result(found) == brute_force(docs)


def test_whole_texts_travel_compressed(spark, monkeypatch):
    rng, sent, cut = random.Random(4), spark.sparkContext.accumulator(0), suffix_dedup._cut
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
    docs = [(i, " ".join(rng.choices(words, k=200))) for i in range(1000)]

    def counted(table):
        sent.add(table.nbytes)
        return cut(table)

    monkeypatch.setattr(suffix_dedup, "_cut", counted)
    found = suffix_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(2)).collect()
    assert len(found) == 1000 and 0 < sent.value < sum(len(t) for _, t in docs) / 2


def test_removed_spans_travel_in_few_rows(spark, monkeypatch):
    rng, pack, sent = random.Random(5), suffix_dedup._packed_spans, []
    texts = ["".join(rng.choices("abcdefghij ", k=80)) for _ in range(1000)]
    docs = [(i, texts[i % 1000]) for i in range(3000)]

    def kept(spans):
        sent.append(pack(spans))
        return sent[-1]

    monkeypatch.setattr(suffix_dedup, "_packed_spans", kept)
    found = suffix_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert sum(not r.kept for r in found) == 2000
    most = max(r["count"] for r in sent[0].groupBy(F.spark_partition_id()).count().collect())
    assert most <= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_and_null_ids(spark):
    long = "0123456789" * 6
    df = spark.createDataFrame([(1, long), (1, long), (None, long), (None, "q" * 60), (None, "q" * 60)], "doc_id long, text string")
    found = suffix_dedup.remove_repeated_passages(df).collect()
    assert sorted((str(r.doc_id), len(r.kept)) for r in found) == [("1", 60), ("1", 60), ("None", 0), ("None", 60), ("None", 60)]
    assert suffix_dedup.remove_repeated_passages(df.limit(0)).count() == 0


def test_sorting_puts_equal_strings_together():
    rng = random.Random(8)
    data = bytes(rng.choices(b"ab", k=400)) * 2 + b"c" * 60
    starts = np.arange(len(data) - 50)
    groups = list(suffix_dedup.sort_strings(data, starts, np.zeros(len(starts), np.int64)))
    strings = [data[g[0] : g[0] + 50] for g in groups]
    assert strings == sorted(set(strings)) and all(data[k : k + 50] == s for g, s in zip(groups, strings) for k in g)
    every = [data[a : a + 50] for a in starts]
    assert {s for s in every if every.count(s) > 1} <= {s for g, s in zip(groups, strings) if len(g) > 1}


def test_documents_table(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    rows = queries.repeated_passages(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute_force(docs)
