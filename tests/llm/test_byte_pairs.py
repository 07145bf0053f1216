"""Byte-pair ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlake.llm import byte_pairs, queries
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "It's  two  spaces\t\ttabs \n end ", "I'LL they'll 'tis", "Ça va? 日本語。テスト", "x" * 5001, "ab" * 3000,
    "word " * 3000, "12 345 6789 !!! ... 🙂🙂", "  wide　spaces\x1c\x85\xa0.", "�﻿\x00\x7f", "ẹ́ ½ ① ² ٣",
    "a<|endoftext|>b", "<|endoftext|><|endoftext|> <|endof", " <|endoftext|> ", "a" + " " * 300_000 + "b", "\n" * 100_000, "new letters: ꟎\U00016ea0 end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def pairs():
    with open(PATH, encoding="utf-8") as f:
        return byte_pairs.BytePairs(f.read())


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_odd_texts_with_clashing_columns(spark, tokenizer):
    df = spark.createDataFrame([(t, "x", i, 7) for i, t in enumerate(ODD_TEXTS)], "text string, ids string, doc_id int, n_tokens int")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(df)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        want = library_ids(tokenizer, ODD_TEXTS[r.doc_id])
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.text == tokenizer.decode(want, skip_special_tokens=False) == (ODD_TEXTS[r.doc_id] or "")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(df.limit(0))).count() == 0


def test_every_character(tokenizer, pairs):
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}! {c}" for c in letters[k : k + 64]) for k in range(0, len(letters), 64)]
    got = pairs.encode(texts)
    for text, ids, want in zip(texts, got, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert pairs.decode(ids) == text


def test_random_texts(tokenizer, pairs):
    rng = np.random.default_rng(3)
    for letters in ("ab", "aab  ", "the and ing ", "aeiou tnsr\n'.", "0123 é日"):
        texts = ["".join(rng.choice(list(letters), rng.integers(0, 60))) for _ in range(400)]
        for text, ids in zip(texts, pairs.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library_ids(tokenizer, text)


def test_long_texts_are_cut_without_a_trace(tokenizer, pairs, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 7)
    monkeypatch.setattr(byte_pairs, "WORDS", 5)
    text = "Some  longer text,\n\n with   gaps; it's cut  often.   "
    assert np.frombuffer(pairs.encode([text])[0], "<u4").tolist() == library_ids(tokenizer, text)


def test_any_ids_decode_as_in_the_library(tokenizer, pairs):
    rng = np.random.default_rng(4)
    for _ in range(300):
        ids = rng.integers(0, 50257, rng.integers(0, 12))
        assert pairs.decode(ids.astype("<u4").tobytes()) == tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert pairs.decode(np.array([64, 4_000_000_000], "<u4").tobytes()) == "a"


def test_documents_table(spark, tokenizer):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in byte_pairs.encode_texts(docs).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library_ids(tokenizer, texts[r.doc_id])
    found = queries.encoded_documents(spark, data_dir("odd"))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and found.count() > 0
