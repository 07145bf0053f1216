"""Benchmark decontamination with suffix arrays of the training text.

Each batch of documents gets a suffix array over its words: the start places
of its suffixes in word order, sorted as deep as the longest benchmark item,
as nothing longer can match. Suffixes that start with no word pair of the
benchmark cannot match and are left out. Every benchmark suffix is then found
by binary search: its neighbours give the longest verbatim match, and the
range of suffixes that start with a window gives all places of the window.

Words are runs of ASCII letters and digits and of anything outside ASCII, A-Z
counting as a-z. A window is `WINDOW` consecutive words of an item; an item of
fewer words, but at least one, is one window. Words are compared by 64-bit
hashes.

Only the benchmark is sent to the tasks, in blocks of at most about
`BLOCK_BYTES` of text; with several blocks the documents are gone through once
for each, and the finds are joined by row.

Defined results: null or empty documents have no words and are clean; null or
empty items match nothing; a null item id is left out of the listed ids, but
its text still counts; repeated items are listed once; repeated rows stay
repeated; without items all is clean; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.llm.common import WordHasher, ascii_letters_and_digits, ragged, slices, stored, with_fields

WINDOW = 10
BLOCK_BYTES = 16 << 20

FOUND = [
    ("n_words", T.LongType()), ("hit_spans", T.ArrayType(T.LongType())), ("found_items", T.ArrayType(T.StringType())),
    ("longest_match", T.LongType()), ("longest_match_start", T.LongType()),
]


class Benchmark(NamedTuple):
    """Word ids of all items, one after the other, and what the search needs of them.

    A word's id is its place in `vocabulary` plus 1, so that comparing ids sorts words in one fixed order.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    names: list[str | None]
    pairs: np.ndarray
    singles: np.ndarray
    window: int


def read_benchmark(texts: list[str | None], names: list[str | None], window: int = WINDOW) -> Benchmark:
    hasher, parts, counts = WordHasher(ascii_letters_and_digits()), [np.zeros(0, np.uint64)], [0]
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        words, ends = hasher(data, offsets)
        parts.append(words)
        counts.extend(np.diff(ends))
    hashes, offsets = np.concatenate(parts), np.cumsum(counts)
    vocabulary = np.unique(hashes)
    words = np.searchsorted(vocabulary, hashes).astype(np.int64) + 1
    sizes = np.diff(offsets)
    last = np.zeros(len(words), bool)
    last[offsets[1:][sizes > 0] - 1] = True
    pairs = np.unique((words[:-1] << 32 | words[1:])[~last[:-1]]) if len(words) else words
    singles = np.unique(words[offsets[:-1][sizes == 1]])
    return Benchmark(vocabulary, words, offsets, names, pairs, singles, window)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class SuffixArray:
    """Suffixes of many texts at once, in word order; each ends with its text (shown as word 0)."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, starts: np.ndarray, depth: int):
        """`ends`: for each of `starts`, where its text ends. Sorts `depth` words deep."""
        self.words = np.append(words, 0)
        order = np.arange(len(starts))
        rank = np.zeros(len(starts), np.int64)  # equal for suffixes that are equal so far
        tied = order.copy()
        for k in range(0, depth, 2):
            if not len(tied):
                break
            suffix = order[tied]
            keys = self.word(starts[suffix], ends[suffix], k) << 32 | self.word(starts[suffix], ends[suffix], k + 1)
            again = np.lexsort((keys, rank[tied]))
            order[tied], keys = suffix[again], keys[again]
            group = rank[tied]
            new = np.ones(len(tied), bool)
            new[1:] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
            rank[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            alone = new & np.append(new[1:], True)
            tied = tied[~alone & (keys & 0xFFFFFFFF != 0)]
        self.starts, self.ends = starts[order], ends[order]

    def word(self, starts: np.ndarray, ends: np.ndarray, k: int) -> np.ndarray:
        at = starts + k
        return np.where(at < ends, self.words[np.minimum(at, len(self.words) - 1)], 0)

    def search(self, texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the suffixes that start with each text texts[start : start + size]."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.starts))
        for k in range(int(sizes.max(initial=0))):
            open_ = np.flatnonzero((k < sizes) & (low < high))
            if not len(open_):
                break
            wanted = texts[starts[open_] + k]
            for side in (0, 1):
                a, b = low[open_].copy(), high[open_].copy()
                while (busy := a < b).any():
                    middle = (a + b) // 2
                    at = np.minimum(middle, len(self.starts) - 1)
                    before = self.word(self.starts[at], self.ends[at], k) < wanted + side
                    a, b = np.where(busy & before, middle + 1, a), np.where(busy & ~before, middle, b)
                if side:
                    high[open_] = a
                else:
                    first = a
            low[open_] = first
        return low, high


def _common(suffixes: SuffixArray, at: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of first words that suffix `at` shares with each text, at the same index."""
    shared = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    while len(going):
        k = shared[going]
        own = np.where(starts[going] + k < ends[going], texts[np.minimum(starts[going] + k, len(texts) - 1)], -1)
        going = going[own == suffixes.word(suffixes.starts[at[going]], suffixes.ends[at[going]], k)]
        shared[going] += 1
    return shared


def search_documents(words: np.ndarray, offsets: np.ndarray, benchmark: Benchmark) -> list[tuple[int, int, int, int, int]]:
    """Matches in the documents' words: (document, first word, words, benchmark item, length of a window or longest match).

    For each window found there are its places, and for each benchmark suffix
    with at least `window` words in common its longest match.
    """
    vocabulary = benchmark.vocabulary
    if not len(words) or not len(vocabulary):
        return []
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    ids = np.where(vocabulary[at] == words, at + 1, len(vocabulary) + 1)
    follows = np.append(ids[1:], 0)
    ends = offsets[1:][np.searchsorted(offsets, np.arange(len(words)), "right") - 1]
    inner = np.arange(1, len(words) + 1) < ends
    starts = np.flatnonzero(inner & _is_in(ids << 32 | follows, benchmark.pairs) | _is_in(ids, benchmark.singles))
    if not len(starts):
        return []
    sizes = np.diff(benchmark.offsets)
    suffixes = SuffixArray(ids, ends[starts], starts, int(sizes.max()))
    tests = np.arange(len(benchmark.words))
    item = np.searchsorted(benchmark.offsets, tests, "right") - 1
    left = benchmark.offsets[item + 1] - tests
    whole = np.minimum(sizes[item], benchmark.window)
    tests, item, left, whole = (x[left >= whole] for x in (tests, item, left, whole))
    low, high = suffixes.search(benchmark.words, tests, whole)
    hit = np.flatnonzero(low < high)
    places = ragged(low[hit], (high - low)[hit])
    first, items, size = suffixes.starts[places], np.repeat(item[hit], (high - low)[hit]), np.repeat(whole[hit], (high - low)[hit])
    longest = _common(suffixes, places, benchmark.words, np.repeat(tests[hit], (high - low)[hit]), np.repeat((tests + left)[hit], (high - low)[hit]))
    docs = np.searchsorted(offsets, first, "right") - 1
    return list(zip(docs.tolist(), (first - offsets[docs]).tolist(), size.tolist(), items.tolist(), longest.tolist(), strict=True))


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint spans as start, end, start, end, ..."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += (a, b)
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """`docs` with what of the benchmark (item id and `text`) they hold.

    Adds n_words, hit_spans (start and end of each run of words inside windows,
    one after the other), found_items (ids of items with windows here, sorted as
    text), and length and first word of the longest verbatim match.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("name"), F.col("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    names = [n for n, _ in FOUND]
    found = docs.drop(*names)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(read_benchmark([r.text for r in rows], [r.name for r in rows], window))
        found = _search(found, shared, text_col)
        if k + 1 < blocks:
            found = stored(found)
    return found


def _search(docs: DataFrame, shared, text_col: str) -> DataFrame:
    """Adds the finds of one block of items to those that `docs` may have already."""
    names = [n for n, _ in FOUND]
    others = [c for c in docs.columns if c not in names]
    before = "hit_spans" in docs.columns
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64(), pa.int64()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, benchmark = WordHasher(ascii_letters_and_digits()), shared.value
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(text_col), 4 << 20):
                words, ends = hasher(data, offsets)
                part = batch.slice(first, end - first)
                spans: dict[int, list] = {}
                items: dict[int, set] = {}
                longest: dict[int, tuple[int, int]] = {}
                if before:
                    for i, (s, n, m, at) in enumerate(zip(*(part.column(c).to_pylist() for c in names[1:]), strict=True)):
                        if s:
                            spans[i], items[i], longest[i] = list(zip(s[::2], s[1::2], strict=True)), set(n), (m, -at)
                for doc, at, size, item, match in search_documents(words, ends, benchmark):
                    spans.setdefault(doc, []).append((at, at + size))
                    items.setdefault(doc, set()).add(benchmark.names[item])
                    longest[doc] = max(longest.get(doc, (0, 0)), (match, -at))
                each = range(end - first)
                columns = [
                    np.diff(ends), [_merged(spans[i]) if i in spans else [] for i in each],
                    [sorted(x for x in items[i] if x is not None) if i in items else [] for i in each],
                    [longest.get(i, (0, 0))[0] for i in each], [-longest[i][1] if i in longest else None for i in each],
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], [*others, *names])

    return docs.mapInArrow(search, with_fields(docs.select(*others), *FOUND))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that hold no window of the benchmark, with their columns unchanged."""
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    return find_contamination(marked, benchmark).where(F.size("hit_spans") == 0).select("row.*")
