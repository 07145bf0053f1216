"""Exact deduplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from playlake.llm import exact_dedup, queries
from tests.conftest import data_dir


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items() for _, doc_id in g)


def test_small_rows(spark):
    texts = ["a b", "ab", "a  b", None, "", " \t\n", "A b", "a b", "x" * 100_000, "x" * 99_999 + " x", "é", "é", *["copy"] * 50]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, digest string")
    found = exact_dedup.find_exact_duplicates(df)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    kept = exact_dedup.drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {x[0] for x in brute_force(rows) if x[3]}
    assert exact_dedup.find_exact_duplicates(df.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_keep_one(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c")], "doc_id long, text string")
    assert exact_dedup.find_exact_duplicates(df).where("kept").count() == 3
    assert sorted(map(str, map(tuple, exact_dedup.drop_exact_duplicates(df).collect()))) == ["(1, 'a')", "(None, 'b')", "(None, 'c')"]


def test_documents_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.exact_duplicates(spark, data_dir("odd")).collect())) == brute_force(rows)
