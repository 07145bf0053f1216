"""Grouping spelling variants: words of a corpus that are one edit apart from a far more frequent one.

A word is a run of letters (A to Z and U+00C0 to U+00FF; A-Z count as a-z). An
edit changes how often letters occur by two in all, so near words are close
neighbours as vectors of letter counts:

1. Tasks count the words of their texts, and send each word once in a while.
2. K-d trees over a bounded sample of the words, one for each word length, cut the space
   of letter counts into cells of about `CELL` words. Each word is sent to its
   own cell and to those within reach of an edit, of its length and the two next to it.
3. In a cell, another k-d tree finds the words within reach: for a replaced
   letter those of the same length at a distance of two, for an inserted or
   deleted one those of the next length at a distance of one. Boxes around the
   tree's nodes leave out most words. Only then is the order of letters compared.
4. A word gets one row from each cell: how many near words it has there and the
   most frequent one. No pairs leave a cell.

Defined results: null text has no words; words of any length are taken whole;
repeated rows count each; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.common import stored

#: The letters as Latin-1 bytes, which are also their code points.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
_LOWER = bytes(b if b in LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Distinct words that a task counts before it sends them, and characters of a text that it cuts into words at a time.
HELD = 500_000
PART = 1 << 22
#: Words of a cell, of the sample from which cells are made, and of a tree's leaf.
CELL, SAMPLE, LEAF = 5_000, 100_000, 48
#: Letter counts that are compared at a time.
STEP = 1 << 22


def words_of(text: str) -> Iterator[list[bytes]]:
    """The text's words in Latin-1, some at a time."""
    data = text.encode("latin-1", "replace").translate(_LOWER)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PART)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """Rows (word, n) of the words with at least `min_length` letters in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= min_length}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for words in words_of(text.as_py() or ""):
                    found.update(words)
                if len(found) > HELD:
                    yield rows()
        yield rows()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter occurs in each word (0 to 255; more count as 255, which only brings words closer)."""
    width, place = len(LETTERS), np.zeros(256, np.int64)
    place[list(LETTERS)] = np.arange(width)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * width + place[np.frombuffer(b"".join(words), np.uint8)], minlength=len(words) * width)
    return np.minimum(counts, 255).astype(np.int16).reshape(-1, width)


class Node(NamedTuple):
    """A box of a k-d tree: the smallest and largest counts in it, and either the numbers of its points or two smaller boxes."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    halves: tuple[Node, ...] = ()


def grow(counts: np.ndarray, points: np.ndarray, size: int, region: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """A k-d tree over rows of `counts` with up to `size` in a leaf (more only if they are equal).

    Boxes fit the points closely, unless `region` is given: then the leaves
    divide that region, and have room for other points.
    """
    own = counts[points]
    least, most = own.min(0), own.max(0)
    low, high = region or (least, most)
    if len(points) <= size or (least == most).all():
        return Node(low, high, points)
    letter = int(own.var(0).argmax())
    cut = min(int(np.median(own[:, letter])), int(most[letter]) - 1)
    below = own[:, letter] <= cut
    parts = [None, None]
    if region:
        high_below, low_above = high.copy(), low.copy()
        high_below[letter], low_above[letter] = cut, cut + 1
        parts = [(low, high_below), (low_above, high)]
    return Node(low, high, points[:0], tuple(grow(counts, points[side], size, part) for side, part in zip((below, ~below), parts, strict=True)))


def leaves(node: Node) -> Iterator[Node]:
    if node.halves:
        for half in node.halves:
            yield from leaves(half)
    else:
        yield node


def reached(node: Node, counts: np.ndarray, wanted: np.ndarray, distance: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves, each with the rows `wanted` of `counts` whose distance to its box is at most `distance`."""
    own = counts[wanted]
    wanted = wanted[(np.maximum(node.low - own, 0) + np.maximum(own - node.high, 0)).sum(1) <= distance]
    if not len(wanted):
        return
    if not node.halves:
        yield node, wanted
    for half in node.halves:
        yield from reached(half, counts, wanted, distance)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For rows of letters, all of one length or the first ones shorter by one: whether one edit makes them equal."""
    n = short.shape[1]
    if long.shape[1] == n:
        return (short != long).sum(1) == 1
    alike_before = np.logical_and.accumulate(short == long[:, :n], 1).sum(1)
    alike_after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return alike_before + alike_after >= n


def near_pairs(words: list[bytes], is_indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (any word, indexed word) that are one edit apart. Indexed words have one length, the others differ from it by one at most."""
    counts, sizes = letter_counts(words), np.array([len(w) for w in words])
    counts = counts[:, counts.any(0)]
    indexed = np.flatnonzero(is_indexed)
    tree, length = grow(counts, indexed, LEAF), int(sizes[indexed[0]])
    letters = np.array(words, f"S{length + 1}").view(np.uint8).reshape(len(words), -1)
    found = [np.zeros((2, 0), np.int64)]
    for other in (length - 1, length, length + 1):
        distance = 2 if other == length else 1
        for leaf, asking in reached(tree, counts, np.flatnonzero(sizes == other), distance):
            step = max(1, STEP // (len(leaf.points) * counts.shape[1]))
            for k in range(0, len(asking), step):
                part = asking[k : k + step]
                close = np.abs(counts[part][:, None] - counts[leaf.points]).sum(2) <= distance
                a, b = (rows[i] for rows, i in zip((part, leaf.points), np.nonzero(close), strict=True))
                short, long = (a, b) if other < length else (b, a)
                good = one_edit_apart(letters[short, : min(other, length)], letters[long, : max(other, length)])
                found.append(np.stack([a[good], b[good]]))
    return tuple(np.concatenate(found, 1))


#: All possible letter counts, for word lengths that need no tree.
REGION = np.zeros(len(LETTERS), np.int16), np.full(len(LETTERS), 255, np.int16)
WHOLE = Node(*REGION, np.zeros(1, np.int64))


def _cells(words: DataFrame) -> dict[int, Node]:
    """Trees by word length whose leaves divide all letter counts, for lengths with more than about `CELL` words."""
    total, by_length = words.count(), {}
    share = min(1.0, SAMPLE / max(total, 1))
    for (word,) in words.select("word").sample(share, seed=1).collect() if total > CELL else ():
        by_length.setdefault(len(word), []).append(word.encode("latin-1"))
    return {n: grow(letter_counts(own), np.arange(len(own)), max(1, int(CELL * share)), REGION) for n, own in by_length.items() if len(own) > CELL * share}


def count_near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, n_near, form, form_n) for stored rows (word, n).

    Counts the words that are one edit away; `form` is the most frequent of
    them (the first in the order of code points, if several are) and occurs `form_n` times.
    """
    trees = words.sparkSession.sparkContext.broadcast(_cells(words))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word for its own cell (of its length) and for all cells within reach."""
        for batch in batches:
            own = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            counts, sizes, sent = letter_counts(own), np.array([len(w) for w in own], np.int64), [np.zeros((4, 0), np.int64)]
            for length in np.unique(sizes).tolist():
                for other in (length - 1, length, length + 1):
                    for leaf, asking in reached(trees.value.get(other, WHOLE), counts, np.flatnonzero(sizes == length), 2 if other == length else 1):
                        inside = ((counts[asking] >= leaf.low) & (counts[asking] <= leaf.high)).all(1) & (other == length)
                        sent.append(np.stack([np.full_like(asking, other), np.full_like(asking, leaf.points[0]), inside, asking]))
            length, place, inside, rows = np.concatenate(sent, 1)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(place), pa.array(inside == 1), *batch.take(pa.array(rows)).columns], ["length", "cell", "indexed", "word", "n"])

    def compare(table: pa.Table) -> pa.Table:
        """One row for each word of the cell, and for each other one with near words in it."""
        indexed, n = table.column("indexed").to_numpy(), table.column("n").to_numpy()
        own = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        asking, near = near_pairs(own, indexed) if indexed.any() else np.zeros((2, 0), np.int64)
        rank = np.argsort(np.argsort(np.array(own)))
        order = np.lexsort((rank[near], -n[near], asking))
        first = order[np.diff(asking[order], prepend=-1) > 0]
        best = np.full(len(own), -1)
        best[asking[first]] = near[first]
        rows = np.flatnonzero(indexed | (best >= 0))
        form = pa.array(best[rows], mask=best[rows] < 0)
        return pa.table({
            "word": table.column("word").take(pa.array(rows)), "n": n[rows], "n_near": np.bincount(asking, minlength=len(own))[rows],
            "form": table.column("word").take(form), "form_n": table.column("n").take(form)})

    found = words.select("word", "n").mapInArrow(send, "length long, cell long, indexed boolean, word string, n long").groupBy("length", "cell").applyInArrow(
        compare, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """Rows (word, root) for stored rows (word, form) without circles: the end of each word's chain of forms.

    Each step doubles how far a word has come along its chain.
    """
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct word with at least `min_length` letters and `min_count` occurrences in all texts.

    Returns word, form, root, n (occurrences), n_near (how many words are one
    edit away) and form_n. A word's form is the most frequent near word if that
    occurs at least `ratio` times as often (2 at least), else null; root is the
    end of the chain of forms, or the word itself.
    """
    words = stored(count_words(docs, text_col, min_length).where(F.col("n") >= min_count))
    is_variant = F.col("form_n") >= ratio * F.col("n")
    found = stored(count_near_words(words).select(
        "word", F.when(is_variant, F.col("form")).alias("form"), "n", "n_near", F.when(is_variant, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
