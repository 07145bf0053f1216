"""Language identification: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

from playlake.llm import language_id, queries
from tests.conftest import data_dir

# Made-up sentences to learn from.
LABELLED = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the house is old", "en"), (4, "das Haus ist alt", "de"), (5, None, "en"), (6, "x", None)]


def test_odd_rows(spark):
    model = language_id.fit_language_model(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))
    texts = [None, "", "123 !? ½ ① ² _", "the", "UND DIE", "hundert", "日本", "the " * 100_000]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = [(r.lang_pred, r.score) for r in sorted(language_id.identify_language(df, model).collect())]
    assert [x[0] for x in found[:6]] == ["und", "und", "und", "en", "de", "de"] and found[6][0] in ("en", "de") and found[7][0] == "en"
    assert all(0 <= s <= 1 for _, s in found) and {s for _, s in found[:3]} == {0.0}


def plain_language(text, labelled):
    """Language by the same rule, straight from the labelled texts: known words count as such, others by the longest n-grams known."""
    letters = lambda t: "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in t.lower()).split()
    counts = {"word": Counter(), "gram": Counter()}
    for _, t, lang in labelled:
        for w in letters(t) if t and lang else ():
            counts["word"][w, lang] += 1
            marked = f"<{w}>"
            counts["gram"].update((marked[i:j], lang) for i in range(len(marked)) for j in range(i + 1, min(i + 4, len(marked)) + 1))
    langs = sorted({lang for _, lang in counts["word"]})
    known = {kind: {x for x, _ in c} for kind, c in counts.items()}
    def log(kind, x, lang):
        total = sum(n for (_, other), n in counts[kind].items() if other == lang)
        return math.log((counts[kind][x, lang] + 0.5) / (total + 0.5 * (len(known[kind]) + 1) + 0.0))
    parts = []
    for w in letters(text or ""):
        if w in known["word"]:
            parts.append(("word", w))
            continue
        marked, at = f"<{w}>", 0
        while at < len(marked):
            size = next((n for n in range(4, 0, -1) if at + n <= len(marked) and marked[at : at + n] in known["gram"]), 0)
            if size:
                parts.append(("gram", marked[at : at + size]))
            at += size or 1
    if not letters(text or ""):
        return "und"
    sums = {lang: sum(log(kind, x, lang) for kind, x in parts) for lang in langs}
    return min(langs, key=lambda lang: (-round(sums[lang], 3), lang))


def test_only_tasks_hold_all_words_as_objects(spark):
    df = spark.createDataFrame(LABELLED, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(df)
    assert {r.lang_pred for r in language_id.identify_language(df, model).collect()} == {"de", "en", "und"}
    assert not {"words", "grams"} & set(vars(model)) and "hund" in model.words


def test_equals_plain_counting(spark):
    model = language_id.fit_language_model(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))
    texts = ["cat", "Hund", "alte Hunde", "oldest houses", "½", "① x", "ab\u0301c", "dogs und cats", "der the", "qqq", "th", "katzenhaus " * 50, "e", "a" * 3000, None]
    for text in texts:
        assert model.predict(text)[0] == plain_language(text, LABELLED), text


def test_equal_scores_give_the_first_language(spark):
    rows = [(1, "same words", "xb"), (2, "same words", "xa")]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("same words and others")[:2] == ("xa", 0.5)


def test_texts_in_unknown_languages_go(spark):
    model = language_id.fit_language_model(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))
    df = spark.createDataFrame([(1, "the old dog"), (2, "日本語の文章"), (3, "Katzen"), (4, "½ ②"), (5, None), (6, "старый дом")], "known long, text string")
    left = language_id.drop_undetermined(df, model)
    assert left.columns == df.columns and {r.known for r in left.collect()} == {1, 3}


def test_nothing_to_learn_from(spark):
    model = language_id.fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("some words") == ("und", 0.0, 0.0)


def test_held_out_accuracy(spark):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    held_out = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]
    assert len(rows) == len(langs) and len(held_out) > 200 and sum(held_out) / len(held_out) > 0.97
