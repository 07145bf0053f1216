"""Near duplicates: an exact join of texts whose sets of word n-grams are similar by Jaccard.

Texts become sets of hashed n-grams (shingles); equal sets count as one. All
sets are ordered rare shingles first: those that no other text has, then those
that few have, then those that many texts share, by their count in the corpus.
Two sets that are similar enough must then share one of their first few
shingles (prefix filter). Pairs that meet at a shingle
have to pass the length and the positional filter, and each that remains is
verified once, with a suffix filter before the full comparison.

A shingle that n similar texts share isn't turned into all n * n / 2 pairs.
First each set is paired with the one before it and with the first one of its
shingle, where sets with the fewest shingles of their own come first: the text
that others are copied from rather than a copy. What these links connect needs no further links: afterwards only
sets of different components that still meet somewhere are paired. So no link
between components is lost, and large groups of near copies cost little.

Defined results: null text and text without words have no shingles and are
linked with nothing; a text with fewer words than an n-gram is one shingle;
equal texts are linked; rows with null ids take part, and the smallest id of a
component skips null; repeated rows stay repeated; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.common import WordHasher, mixed, not_white_space, shingles, slices, stored
from playlake.llm.components import connected_components
from playlake.llm.marks import is_marked, mark_repeated

WORDS = 5
PERCENT = 80
#: The shingles with at least one in so many of all occurrences are ordered by their frequency: never more than this number.
MOST_COMMON = 1 << 20
#: So many shingles before one are looked at to see whether two sets have met already; any number gives the same pairs.
LOOK_BACK = 8
#: Of a shingle in a set: the set, its size, the shingle's place in it, and how many shingles before are in other sets too.
ENTRY = ("key", "size", "place", "earlier")


def text_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingles of each text."""
    hasher = WordHasher(not_white_space())
    for _, _, data, offsets in slices(column):
        found, ends = shingles(*hasher(data, offsets), words)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield np.unique(found[a:b])


def set_key(items: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mixed(np.array([mixed(items).sum(dtype=np.uint64) + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def enough(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets with so many shared elements are similar enough."""
    return shared * (100 + percent) >= (size_a + size_b) * percent


def _summarise(docs: DataFrame, words: int) -> DataFrame:
    """Rows of texts (id, text_hash, key, size), and rows of shingles (shingle, times) that occur repeatedly within a task."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        count = 0

        def repeated() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            more = times > 1
            n = int(more.sum())
            return pa.RecordBatch.from_pydict({
                "id": pa.nulls(n, id_type), "text_hash": pa.nulls(n, pa.int64()), "key": pa.nulls(n, pa.int64()), "size": pa.nulls(n, pa.int64()),
                "shingle": found[more].view(np.int64), "times": times[more].astype(np.int64)})

        id_type = pa.int64()
        for batch in batches:
            keys, sizes, id_type = [], [], batch.column("id").type
            for items in text_sets(batch.column("text"), words):
                keys.append(set_key(items) if len(items) else None)
                sizes.append(len(items))
                waiting.append(items)
                count += len(items)
                if count > 4_000_000:
                    yield repeated()
                    waiting.clear()
                    count = 0
            n = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "text_hash": batch.column("text_hash"), "key": pa.array(keys, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "shingle": pa.nulls(n, pa.int64()), "times": pa.nulls(n, pa.int64())})
        if count:
            yield repeated()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(summarise, f"id {id_type}, text_hash long, key long, size long, shingle long, times long")


def _different_sets(columns: Iterator[pa.Array], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys and sets of a task's texts; equal sets mostly come once."""
    seen: set[int] = set()
    for column in columns:
        if len(seen) > 1_000_000:
            seen.clear()
        for items in text_sets(column, words):
            if len(items) and (key := set_key(items)) not in seen:
                seen.add(key)
                yield key, items


def _prefixes(docs: DataFrame, marks: np.ndarray, common: tuple[np.ndarray, np.ndarray], words: int, percent: int) -> DataFrame:
    """Rows (shingle, key, size, place, earlier) for the first shingles of each set, as many as a similar set cannot all lack.

    Shingles that no other set has come first and are left out; `earlier`
    counts the others before a shingle. Sets with any row have one more, with
    all their shingles (key, items).
    """
    shared = docs.sparkSession.sparkContext.broadcast((marks, *common))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, names, times = shared.value
        rows: list[tuple[np.ndarray, int, int, np.ndarray, bytes]] = []

        def table() -> pa.RecordBatch:
            counts = [len(r[0]) + 1 for r in rows]
            first = np.cumsum(counts) - counts
            items = [None] * sum(counts)
            for at, r in zip(first.tolist(), rows, strict=True):
                items[at] = r[4]
            is_set = np.zeros(len(items), bool)
            is_set[first] = True
            lead = lambda x: np.concatenate([np.zeros(1, x.dtype), x])
            values = [
                np.concatenate([lead(r[0].view(np.int64)) for r in rows]), np.repeat(np.array([r[1] for r in rows], np.int64), counts),
                np.repeat(np.array([r[2] for r in rows], np.int32), counts), np.concatenate([lead(r[3].astype(np.int32)) for r in rows]),
                np.concatenate([np.arange(-1, n - 1, dtype=np.int32) for n in counts])]
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(values[0], mask=is_set), *(pa.array(v) for v in values[1:]), pa.array(items, pa.binary())], ["shingle", "key", "size", "place", "earlier", "items"])

        for key, items in _different_sets((b.column("text") for b in batches), words):
            rank = is_marked(items, field).astype(np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, items), len(names) - 1)
                rank += np.where(names[at] == items, times[at], 0)
            order = np.argsort(rank, kind="stable")[: len(items) - -(-percent * len(items) // 100) + 1]
            place = np.flatnonzero(rank[order])
            if len(place):
                rows.append((items[order[place]], key, len(items), place, items.tobytes()))
                if len(rows) == 2000:
                    yield table()
        if rows:
            yield table()

    return docs.select("text").mapInArrow(prefixes, "shingle long, key long, size int, place int, earlier int, items binary")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length and positional filter of two sets that meet at a shingle, given as prefixes of column names."""
    size_a, size_b, place_a, place_b, earlier_a, earlier_b = (F.col(f"{x}{c}") for c in ("size", "place", "earlier") for x in (a, b))
    most = F.least(earlier_a, earlier_b) + F.least(size_a - place_a, size_b - place_b)
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & enough(most, size_a, size_b, percent)


def suffix_filter(a: np.ndarray, b: np.ndarray, most: int, depth: int = 3) -> bool:
    """Whether two sorted sets may differ in at most `most` elements, by the sizes of parts cut at the same values."""
    parts = [(a, b)]
    for _ in range(depth):
        cut = []
        for x, y in parts:
            if len(x) and len(y):
                middle = x[len(x) // 2]
                i, j = len(x) // 2, int(np.searchsorted(y, middle))
                cut += [(x[:i], y[:j]), (x[i:], y[j:])]
            else:
                cut.append((x, y))
        parts = cut
        if sum(abs(len(x) - len(y)) for x, y in parts) > most:
            return False
    return True


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                least = -(-percent * (len(a) + len(b)) // (100 + percent))
                keep.append(suffix_filter(a, b, len(a) + len(b) - 2 * least) and len(np.intersect1d(a, b, assume_unique=True)) >= least)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("key").alias(c), F.col("items").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(verify, "a long, b long")


def find_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id (smallest id that links lead to), component and text_hash.

    `component` names the component by 64 bits and is null for texts without words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    summary = stored(_summarise(texts, words))
    rows = summary.where("times IS NULL").select("id", "text_hash", "key", "size")
    by_key = rows.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("best"))

    marks = mark_repeated(texts, lambda columns: (items for _, items in _different_sets(columns, words)))
    prefixes = stored(_prefixes(texts, marks, _most_common(summary), words, percent))
    met = stored(_neighbours(prefixes.where("items IS NULL").drop("items")))
    sets = prefixes.where("items IS NOT NULL").select("key", "items").join(met.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    tried = stored(_as_pairs(
        met.where(_may_match("", "first_", percent)).select("key", "first_key"),
        met.where(_may_match("", "before_", percent)).select("key", "before_key")))
    links = stored(_verified(tried, sets, percent))
    components = connected_components(links)
    more = stored(_verified(_across(met, components, percent).join(tried, ["a", "b"], "left_anti"), sets, percent))
    if not more.isEmpty():
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = by_key.join(components, F.col("key") == F.col("node"), "left").select("key", "best", F.coalesce("component", "key").alias("component"))
    least = named.groupBy("component").agg(F.min("best").alias("least"))
    found = named.join(least, "component").select("key", "component", F.col("least.id").alias("component_id"))
    return rows.join(found, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"), "component", "text_hash")


def _most_common(summary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that are counted most, sorted by their hash, and how often they occur."""
    total = summary.agg(F.sum("size")).first()[0] or 0
    counts = summary.where("times IS NOT NULL").groupBy("shingle").agg(F.sum("times").alias("times"))
    found = counts.where(F.col("times") * MOST_COMMON >= total).toArrow()
    names, times = found.column("shingle").to_numpy().view(np.uint64), found.column("times").to_numpy()
    order = np.argsort(names)
    return names[order], times[order]


def _neighbours(entries: DataFrame) -> DataFrame:
    """The entries whose shingle other sets have too, with the first entry of the shingle and the one before."""
    in_order = Window.partitionBy("shingle").orderBy("place", "size", "key")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct(*ENTRY)
    found = entries.select(
        "*", F.first(own).over(in_order).alias("first"), F.lag(own).over(in_order).alias("before"),
        F.min("key").over(whole).alias("least"), F.max("key").over(whole).alias("most"))
    return found.where("least != most").select(
        "shingle", *ENTRY, *(F.col(f"{x}.{c}").alias(f"{x}_{c}") for x in ("first", "before") for c in ENTRY))


def _as_pairs(*frames: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a < b from the two columns of each frame."""
    both = [f.toDF("x", "y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b") for f in frames]
    return reduce(DataFrame.union, both).distinct()


def _across(met: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that meet at a shingle.

    The sets of a shingle's largest component are only paired with the others
    there. Sets that share one of their last few shingles before have met
    already, as all sets have their shingles in the same order, and aren't
    paired again.
    """
    entries = stored(
        met.select("shingle", *ENTRY).distinct().join(components, F.col("key") == F.col("node"), "left")
        .select("shingle", *ENTRY, F.coalesce("component", "key").alias("component")))
    parts = entries.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    several = parts.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    before = Window.partitionBy("key").orderBy("place").rowsBetween(-LOOK_BACK, -1)
    mixed_entries = stored(entries.join(several, "shingle").withColumn("last", F.collect_list("shingle").over(before)))
    columns = (*ENTRY, "component", "last")
    others = mixed_entries.where("component != largest").select("shingle", *(F.col(c).alias(f"other_{c}") for c in columns))
    return _as_pairs(
        others.join(mixed_entries, "shingle").where(F.col("component") != F.col("other_component"))
        .where(_may_match("", "other_", percent) & ~F.arrays_overlap("last", "other_last")).select("key", "other_key"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each component, and rows without words; their columns are unchanged."""
    found = find_near_duplicates(docs, words, percent, id_col, text_col)
    own = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "text_hash")
    kept = (
        found.where("component IS NOT NULL").groupBy("component").agg(F.min(own).alias("best")).select("best.id", "best.text_hash")
        .union(found.where("component IS NULL").select(id_col, "text_hash")).toDF("__kept_id", "__kept_hash"))
    marked = docs.withColumn("__hash", F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col("__kept_id")) & (F.col("__hash") == F.col("__kept_hash"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__hash"]).drop("__hash")
