"""Language identification by words first, then by ever shorter character n-grams.

The model holds the log frequency of words per language. A word that it does
not know is covered from left to right by the longest character n-grams that
it knows, and scored by theirs. It is fitted on labelled rows, whose number is
bounded by `FIT_ROWS` (a hash of the id picks them), and so is the model's size.

Defined results: null text and text without letters give `und` with score 0;
rows whose label is null are not learned from; without any labelled rows all
is `und`; equal scores give the language that comes first in the alphabet;
whole texts count, whatever their length; other columns stay as they are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.llm.common import with_fields

FIT_ROWS = 40_000
LONGEST = 4
UNDETERMINED = "und"
#: Texts of which the model knows a smaller share of letters are in none of its languages.
KNOWN_SHARE = 0.5
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def grams_of(word: str) -> Iterator[str]:
    """Character n-grams of a word with its ends marked; longer ones first at each place."""
    marked = f"<{word}>"
    for n in range(1, LONGEST + 1):
        for i in range(len(marked) - n + 1):
            yield marked[i : i + n]


class LanguageModel:
    """Log frequencies by language of words and of character n-grams.

    Words and n-grams stay in Arrow columns until the first prediction, so the
    program that fits and shares a model needs no Python object for each.
    """

    def __init__(self, langs: list[str], word_items: pa.Array, gram_items: pa.Array, word_logs: np.ndarray, gram_logs: np.ndarray):
        self.langs, self.word_items, self.gram_items, self.word_logs, self.gram_logs = langs, word_items, gram_items, word_logs, gram_logs
        self.seen: dict[str, tuple[tuple[int, ...], int]] = {}

    @cached_property
    def words(self) -> dict[str, int]:
        return {x: k for k, x in enumerate(self.word_items.to_pylist())}

    @cached_property
    def grams(self) -> dict[str, int]:
        return {x: k for k, x in enumerate(self.gram_items.to_pylist())}

    def cover(self, word: str) -> tuple[tuple[int, ...], int]:
        """The known n-grams that cover an unknown word, the longest first, and how many of its letters are in ones of two or more characters."""
        marked, at, found, letters = f"<{word}>", 0, [], 0
        while at < len(marked):
            for n in range(min(LONGEST, len(marked) - at), 0, -1):
                if (k := self.grams.get(marked[at : at + n])) is not None:
                    found.append(k)
                    letters += (min(at + n, len(marked) - 1) - max(at, 1)) * (n > 1)
                    at += n
                    break
            else:
                at += 1
        if len(self.seen) > 300_000:
            self.seen.clear()
        self.seen[word] = tuple(found), letters
        return self.seen[word]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, its probability against the others by the mean score of a word, share of letters that the model knows)."""
        words = _WORD.findall((text or "").lower())
        if not words or not self.langs:
            return UNDETERMINED, 0.0, 0.0
        known, covers, letters = [], [], 0
        for word in words:
            k = self.words.get(word)
            if k is not None:
                known.append(k)
                letters += len(word)
            else:
                grams, inside = self.seen.get(word) or self.cover(word)
                covers.extend(grams)
                letters += inside
        total = self.word_logs[known].sum(0) + self.gram_logs[covers].sum(0)
        mean = total / np.sqrt(len(words))
        odds = np.exp(mean - mean.max())
        best = int(total.argmax())
        return self.langs[best], float(odds[best] / odds.sum()), letters / sum(map(len, words))


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from the rows of `labelled` with a language; the counts are summed by Spark."""
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, FIT_ROWS / max(rows.count(), 1))
    picked = rows.where((F.pmod(F.xxhash64(F.coalesce("id", F.lit(""))), F.lit(1 << 20)) < int(share * (1 << 20))) | F.lit(share == 1.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                by_lang[lang.as_py()].update(_WORD.findall(text.as_py().lower()))
        for lang, words in by_lang.items():
            grams: Counter = Counter()
            for word, n in words.items():
                for g in grams_of(word):
                    grams[g] += n
            for kind, counts in (("word", words), ("gram", grams)):
                yield pa.RecordBatch.from_pydict({
                    "kind": [kind] * len(counts), "lang": [lang] * len(counts), "item": list(counts), "n": pa.array(counts.values(), pa.int64())})

    counts = picked.mapInArrow(count, "kind string, lang string, item string, n long").groupBy("kind", "lang", "item").agg(F.sum("n").alias("n"))
    table = counts.toArrow().sort_by([("kind", "ascending"), ("item", "ascending"), ("lang", "ascending")])
    langs = sorted(pa.compute.unique(table.column("lang")).to_pylist())

    def logs(kind: str) -> tuple[pa.Array, np.ndarray]:
        part = table.filter(pa.compute.equal(table.column("kind"), kind))
        coded = part.column("item").combine_chunks().dictionary_encode()
        found = np.zeros((len(coded.dictionary) + 1, len(langs)))
        found[coded.indices.to_numpy(), pa.compute.index_in(part.column("lang"), pa.array(langs, pa.string())).to_numpy()] = part.column("n").to_numpy()
        total = found.sum(0) + 0.5 * len(found)
        found += 0.5
        found /= total
        return coded.dictionary, np.log(found, out=found).astype(np.float32)

    (words, word_logs), (grams, gram_logs) = logs("word"), logs("gram")
    return LanguageModel(langs, words, grams, word_logs, gram_logs)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` with lang_pred, score and known (0 to 1) added, in place of columns of these names.

    `known` is the share of a text's letters in words or n-grams that the model knows.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "known")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.predict(t.as_py()) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([x[k] for x in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.float64())))],
                [*batch.schema.names, "lang_pred", "score", "known"])

    rest = docs.select(*others)
    return rest.mapInArrow(predict, with_fields(rest, ("lang_pred", T.StringType()), ("score", T.DoubleType()), ("known", T.DoubleType())))


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text is in one of the model's languages, with their columns unchanged.

    Texts without letters go, and those of which the model knows less than
    `KNOWN_SHARE`. Without any languages to tell apart, all texts with letters stay.
    """
    if not model.langs:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    return identify_language(marked, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= KNOWN_SHARE)).select("row.*")
