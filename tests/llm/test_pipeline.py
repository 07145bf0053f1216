"""The pipeline's stages take effect one after the other, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline

TEXT = "these are quite ordinary words number {} which nobody else has written in just this order before today {}"
# Made-up items and documents.
ITEM = "what is the name of the river that flows through the old town of examples"


def test_stages_on_small_rows(spark, scratch):
    texts = {
        1: TEXT.format("one", "x"), 2: TEXT.format("one", " x"), 3: None, 4: "12 34 !!", 5: "q: " + ITEM + "?",
        6: " ".join(f"word{i}" for i in range(100)), 7: " ".join(f"word{i}" for i in range(99)), 8: "Kurz.", 9: "",
    }
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, now = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch).cache()
        assert now.columns == docs.columns
        left.append({r.doc_id for r in now.collect()})
    assert left == [{1, 2, 5, 6, 7, 8}, {2, 5, 6, 7, 8}, {2, 5, 6, 8}, {2, 6, 8}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {2, 6, 8}


def test_documents_without_labels_stay(spark, scratch):
    texts = {1: TEXT.format("one", "x"), 2: None, 3: "12 34 !!", 4: "Kurz.", 5: "日本語", 6: "", 7: "_"}
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.with_language(spark, docs, scratch)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 4, 5}


def test_stages_on_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
