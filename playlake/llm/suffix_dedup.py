"""Removing passages that repeat across documents, byte for byte.

A byte goes if a string of `LENGTH` bytes that covers it also starts in a
document with a smaller id. All such strings are looked at, but not each on
its own: strings that lie next to each other are gathered by their rarest
looking part, the 20-byte gram with the smallest hash in them. Equal strings
have equal anchors, so only what shares an anchor needs comparing.

1. Anchors that may occur in several documents are marked in a bit field of
   fixed size. (Wrong marks cost time, never results.)
2. Tasks name the passages around marked anchors by hashes, compare them and
   send one of each kind on to meet those of other tasks. A passage that very
   many documents share so becomes one row for each task.
3. Where passages with the same anchor differ, but agree next to it, the first
   document of each kind is marked in a second bit field, and only these passages
   are read again and sent as text. The deep-shallow method sorts them: all their suffixes are
   sorted by their first bytes (multikey sorting, 8 bytes at a time), and blind
   tries put in order those that stay equal there. Equal strings are then
   neighbours.
4. An anchor with very many different passages (a common line in ever new
   surroundings) has no group of its own. Tasks take its strings one by one,
   keep the smallest id of each, and deal them out by the strings' hashes.
5. Whole texts meet their removed spans at the end. Both travel compressed, those
   of many documents together, dealt out by hashes of the documents.

Defined results: null text counts as empty; texts under `LENGTH` bytes stay
whole; rows that share an id do not shorten each other, and rows with null ids
come after all others and don't shorten each other either; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.common import mixed, ragged, slices, stored, text_bytes
from playlake.llm.marks import FIELD_BITS, bucket_count, by_bucket, gathered, is_marked, mark_repeated, packed

LENGTH = 50
GRAM = 20
SIDE = (LENGTH - GRAM) // 2
SHALLOW = 16
#: Passages that a task gathers before it compares and sends them.
HELD = 200_000
#: Anchors with so many different passages have these compared string by string.
KINDS = 64
#: Passages whose strings a task compares at a time.
SPREAD = 20_000
#: Bytes of whole texts that a task gathers before it compresses and sends them.
TEXT_HELD = 1 << 25
#: Groups in which whole texts meet their removed spans, for each shuffle partition. Each task sends a row to each group, so there are few of them.
HOMES = 3
#: Bytes of text that are hashed at a time.
STEP = 1 << 19
_CODES = mixed(np.arange(256).astype(np.uint64) + np.uint64(0x51ED270B))
NO_ID = np.iinfo(np.int64).max


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts from those of the parts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def find_passages(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Cuts the texts into overlapping passages of 50 to 80 bytes, so that every string of 50 bytes is in one.

    The strings of a passage have the same anchor. Returns for each passage its
    document (doc), first byte (start), end, anchor (a hash), a hash of all of
    it with the anchor's place (content) and a byte each for the nearest bytes
    before and after the anchor (sides). A string reaches at least `SIDE` bytes
    to one side of its anchor, so passages that share one agree in that byte.
    """
    n = len(data)
    h1 = _CODES[np.concatenate([data, np.zeros(64, np.uint8)])]
    h2 = _joined(h1[:-1], h1[1:])
    h4 = _joined(h2[:-2], h2[2:])
    h8 = _joined(h4[:-4], h4[4:])
    h16 = _joined(h8[:-8], h8[8:])
    gram = _joined(h16[: n + 32], h4[16 : n + 48])
    least, place = gram, np.arange(len(gram), dtype=np.int32)
    for step in (1, 2, 4, 8, LENGTH - GRAM + 1 - 16):
        place = np.where(least[step:] < least[:-step], place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
    sizes = np.diff(offsets)
    strings = ragged(offsets[:-1], np.maximum(sizes - LENGTH + 1, 0))
    anchors = place[strings]
    new = np.ones(len(strings), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (strings[1:] != strings[:-1] + 1)
    heads = np.flatnonzero(new)
    start, end = strings[heads], strings[np.append(heads[1:], len(strings)) - 1 if len(heads) else heads] + LENGTH
    at = anchors[heads]
    h32 = _joined(h16[:-16], h16[16:])
    whole = _joined(_joined(h32[start], h32[(start + end - 32) // 2]), _joined(h32[end - 32], ((end - start) * 128 + at - start).astype(np.uint64)))
    doc = np.searchsorted(offsets, start, "right") - 1
    before = np.where(at - start >= SIDE, _joined(h8[np.maximum(at - SIDE, 0)], h8[np.maximum(at - 8, 0)]) % np.uint64(255) + np.uint64(1), 0)
    after = np.where(end - at - GRAM >= SIDE, _joined(h8[at + GRAM], h8[at + GRAM + SIDE - 8]) % np.uint64(255) + np.uint64(1), 0)
    # Anchors have small hashes, so these are mixed again to spread over all values. Bytes that hashes can do without are left empty, and so take no room.
    return {
        "doc": doc, "start": start - offsets[doc], "end": end - offsets[doc], "anchor": mixed(gram[at]) & ~np.uint64(0xFFFF), "content": whole >> np.uint64(8),
        "at": start, "sides": (before + 256 * after).astype(np.int64)}


def _anchors(columns: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for column in columns:
        for _, _, data, offsets in slices(column, STEP):
            yield find_passages(data, offsets)["anchor"]


def _first_of_kind(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order by anchor, content and id; whether each in that order has a smaller id before it in its kind)."""
    order = np.lexsort((ids, content, anchor))
    a, c, i = anchor[order], content[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, i > i[first]


class BlindTrie:
    """Sorts strings of one length: inner nodes know only the byte where their strings part, leaves hold the strings."""

    def __init__(self) -> None:
        self.root: list | None = None  # inner node: [depth, {byte: node}]; leaf: [string, [numbers]]

    def add(self, string: bytes, number: int) -> None:
        if self.root is None:
            self.root = [string, [number]]
            return
        node = self.root
        while type(node[0]) is int:  # any leaf below shows how far the string agrees
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(number)
            return
        differ = int.from_bytes(node[0]) ^ int.from_bytes(string)
        shared, other = len(string) - (differ.bit_length() + 7) // 8, node[0]
        above, node = None, self.root
        while type(node[0]) is int and node[0] < shared:
            above, node = node, node[1][string[node[0]]]
        leaf = [string, [number]]
        if type(node[0]) is int and node[0] == shared:
            node[1][string[shared]] = leaf
            return
        inner = [shared, {other[shared]: node, string[shared]: leaf}]
        if above is None:
            self.root = inner
        else:
            above[1][string[above[0]]] = inner

    def groups(self) -> Iterator[list[int]]:
        """Numbers of equal strings, in the strings' order."""
        todo = [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if type(node[0]) is int:
                todo.extend(node[1][k] for k in sorted(node[1], reverse=True))
            else:
                yield node[1]


def sort_strings(data: bytes, starts: np.ndarray, groups: np.ndarray) -> Iterator[list[int]]:
    """Deep-shallow sorting of the strings of LENGTH bytes at `starts`, each group by itself.

    Yields the numbers of equal strings, in order; strings that differ from all
    others in their first bytes are left out.
    """
    raw = np.frombuffer(data, np.uint8)
    order, rank = np.arange(len(starts)), groups
    for depth in range(0, SHALLOW, 8):
        key = raw[(starts[order] + depth)[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64)
        again = np.lexsort((key, rank[order]))
        order, key = order[again], key[again]
        old = rank[order]
        new = np.ones(len(order), bool)
        new[1:] = (old[1:] != old[:-1]) | (key[1:] != key[:-1])
        rank = rank.copy()
        rank[order] = np.cumsum(new)
        order = order[~(new & np.append(new[1:], True))]  # what stands alone is in its place
    edges = np.flatnonzero(np.diff(rank[order], prepend=-1, append=-1)) if len(order) else order
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        trie = BlindTrie()
        for k in order[a:b].tolist():
            trie.add(data[starts[k] : starts[k] + LENGTH], k)
        yield from trie.groups()


#: What is sent of each passage to compare it by its hashes, and to compare its text.
NAMED = ("anchor", "content", "id", "check", "start", "end", "sides")
SENT = ("anchor", "id", "check", "start", "end")
#: What is sent of each string.
STRING = ("anchor", "content", "id", "check", "start")


def _packed(columns: list[np.ndarray]) -> bytes:
    """Compressed columns of 64-bit numbers; the first bytes of all numbers come first, then the second ones, and so on."""
    values = np.stack([c.astype(np.int64, copy=False) if c.dtype != np.uint64 else c.view(np.int64) for c in columns])
    return zstandard.compress(values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The columns of all rows, one row after the other."""
    parts = [np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint8).reshape(width, 8, -1) for x in column]
    return np.ascontiguousarray(np.concatenate(parts, 2).transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def merged(spans: np.ndarray) -> np.ndarray:
    """Disjoint spans, in order, that cover the same bytes as `spans` (start, end); spans that touch become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], 1)


def _spans(ids: np.ndarray, checks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    """Removed spans as one row for each document: id, check and the spans' starts and ends."""
    order = np.lexsort((checks, ids))
    ids, checks = ids[order], checks[order]
    heads = np.flatnonzero(np.concatenate([np.ones(min(len(ids), 1), bool), (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])]))
    # Documents are laid one after the other, far apart, and merged together.
    base = np.repeat(np.arange(len(heads), dtype=np.int64), np.diff(heads, append=len(ids))) << 40
    both = merged(np.stack([base + starts[order], base + ends[order]], 1))
    edges = np.searchsorted(both[:, 0] >> 40, np.arange(len(heads) + 1)).tolist()
    both &= (1 << 40) - 1
    return {
        "id": pa.array(ids[heads], pa.int64()), "check": pa.array(checks[heads], pa.int64()),
        "spans": pa.array([both[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())}


def _marked_passages(batches: Iterator[pa.RecordBatch], is_wanted: Callable[[dict], np.ndarray], with_text: bool) -> Iterator[tuple[dict, np.ndarray]]:
    """Wanted passages of a task's texts, many at a time, with the bytes of all of them (if asked for)."""
    held, texts, count = [], [np.zeros(0, np.uint8)], 0
    for batch in batches:
        ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        checks = batch.column("check").to_numpy(zero_copy_only=False)
        for first, _, data, offsets in slices(batch.column("text"), STEP):
            found = find_passages(data, offsets)
            found |= {"id": ids[first + found["doc"]], "check": checks[first + found["doc"]]}
            keep = np.flatnonzero(is_wanted(found))
            if not len(keep):
                continue
            found = {c: x[keep] for c, x in found.items()}
            if with_text:
                texts.append(data[ragged(found["at"], found["end"] - found["start"])])
            held.append({c: found[c] for c in NAMED})
            count += len(keep)
            if count > HELD:
                yield {c: np.concatenate([h[c] for h in held]) for c in NAMED}, np.concatenate(texts)
                held, texts, count = [], texts[:1], 0
    if held:
        yield {c: np.concatenate([h[c] for h in held]) for c in NAMED}, np.concatenate(texts)


def _kinds(anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where each anchor begins, the number of each passage's kind in its anchor) for passages in order of anchor and content."""
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    kind = np.cumsum(new | np.append(True, content[1:] != content[:-1])[: len(new)])
    heads = np.flatnonzero(new)
    return heads, kind - np.repeat(kind[heads], np.diff(heads, append=len(anchor)))


def _compare_in_tasks(texts: DataFrame, marks: Broadcast, buckets: int, most: int) -> DataFrame:
    """Packed rows (bucket, passages, ...) of the names of marked passages, one of each kind.

    `most` kinds of an anchor are enough to tell that its strings are to be compared one by one.
    Where the task has the same passage in a document with a smaller id, it is
    settled: such spans come as (id, check, spans) in rows of their own.
    """
    schema = pa.schema([("bucket", pa.int32()), ("passages", pa.binary()), ("id", pa.int64()), ("check", pa.int64()), ("spans", pa.binary())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p, _ in _marked_passages(batches, lambda found: is_marked(found["anchor"], marks.value), False):
            order, later = _first_of_kind(p["anchor"], p["content"], p["id"])
            gone, left = order[later], order[~later]
            left = left[_kinds(p["anchor"][left], p["content"][left])[1] < most]
            done = _spans(*(p[c][gone] for c in ("id", "check", "start", "end")))
            n = len(done["id"])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32) % buckets), pa.nulls(n, pa.binary()), *done.values()], schema=schema)
            rows = [(k, _packed([p[c][left[part]] for c in NAMED])) for k, part in by_bucket(p["anchor"][left], buckets)]
            n = len(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary()),
                pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], schema=schema)

    return texts.mapInArrow(compare, "bucket int, passages binary, id long, check long, spans binary")


def _place(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes of passages of documents; they begin with the bits by which the anchors are dealt to buckets."""
    bits = np.uint64(buckets.bit_length() - 1)
    rest = np.uint64(64) - bits
    return anchor.view(np.uint64) >> rest << rest | mixed(content.view(np.uint64) + mixed(ids.view(np.uint64))) >> bits


def _many(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """The place that is marked for an anchor whose strings are compared one by one."""
    return _place(anchor, anchor, np.zeros_like(anchor), buckets)


def _has_partner(anchor: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Whether another passage with the same anchor agrees in a side; the passages are in order of anchors."""
    found, group = np.zeros(len(anchor), bool), np.cumsum(np.diff(anchor, prepend=0) != 0)
    for side in (sides & 255, sides >> 8):
        _, kind, times = np.unique(group * 256 + side, return_inverse=True, return_counts=True)
        found |= (times[kind] > 1) & (side > 0)
    return found


def _compare_names(table: pa.Table, buckets: int, most: int) -> pa.Table:
    """Removed spans: those that are settled, and passages that other tasks have in a document with a smaller id.

    One more row has the part of the field that marks the passages whose text must be compared.
    """
    empty = pa.compute.is_null(table.column("passages"))
    done, sent = table.filter(empty).select(["id", "check", "spans"]), table.filter(pa.compute.invert(empty))
    if not len(sent):
        return done.append_column("bucket", pa.nulls(len(done), pa.int32())).append_column("field", pa.nulls(len(done), pa.binary()))
    anchor, content, ids, checks, starts, ends, sides = _unpacked(sent.column("passages"), len(NAMED))
    order, later = _first_of_kind(anchor, content, ids)
    gone, left = order[later], order[~later]
    # Anchors whose passages are not all the same.
    a, c = anchor[left], content[left]
    heads, kind = _kinds(a, c)
    kinds = np.maximum.reduceat(kind, heads) + 1
    left = left[np.repeat((kinds > 1) & (kinds < most), np.diff(heads, append=len(a))) & _has_partner(a, sides[left])]
    places = np.concatenate([_place(anchor[left], content[left], ids[left], buckets), _many(a[heads[kinds >= most]], buckets)])
    bits = buckets.bit_length() - 1
    field = np.zeros(1 << FIELD_BITS - bits, bool)
    field[places << np.uint64(bits) >> np.uint64(64 - FIELD_BITS + bits)] = True
    spans = pa.concat_tables([done, pa.table(_spans(ids[gone], checks[gone], starts[gone], ends[gone]), schema=done.schema)])
    n = len(spans)
    return pa.table({
        **{name: pa.chunked_array([*spans.column(name).chunks, pa.nulls(1, spans.column(name).type)]) for name in ("id", "check", "spans")},
        "bucket": pa.concat_arrays([pa.nulls(n, pa.int32()), sent.column("bucket")[:1].combine_chunks()]),
        "field": pa.array([None] * n + [packed(field)], pa.binary())})


def _strings(p: dict[str, np.ndarray], data: np.ndarray) -> dict[str, np.ndarray]:
    """All strings of LENGTH bytes in passages whose bytes are `data`."""
    lengths = p["end"] - p["start"]
    at, counts = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
    grams = _CODES[np.concatenate([data, np.zeros(64, np.uint8)])]
    for step in (1, 2, 4, 8, 16):
        grams = _joined(grams[:-step], grams[step:])
    passage, places = np.repeat(np.arange(len(at)), counts), ragged(at, counts)
    return {
        "anchor": p["anchor"][passage], "content": _joined(grams[places], grams[places + LENGTH - 32]), "id": p["id"][passage],
        "check": p["check"][passage], "start": p["start"][passage] + places - at[passage]}


def _send_texts(texts: DataFrame, marks: Broadcast, buckets: int) -> DataFrame:
    """Packed rows (bucket, passages, bytes, ...) of the passages that `marks` names, with their text.

    Strings that are compared one by one come without bytes, the first of each
    kind in the task; the others are settled, as rows (id, check, spans).
    """
    schema = pa.schema([
        ("bucket", pa.int32()), ("passages", pa.binary()), ("bytes", pa.binary()), ("id", pa.int64()), ("check", pa.int64()), ("spans", pa.binary())])

    def rows_of(sent: list[tuple[int, bytes, bytes | None]]) -> pa.RecordBatch:
        n, columns = len(sent), list(zip(*sent, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, schema.types[:3], strict=True)), *(pa.nulls(n, t) for t in schema.types[3:])], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_many = lambda found: is_marked(_many(found["anchor"], buckets), marks.value)
        wanted = lambda found: is_many(found) | is_marked(_place(found["anchor"], found["content"], found["id"], buckets), marks.value)
        for p, data in _marked_passages(batches, wanted, True):
            lengths = p["end"] - p["start"]
            at = np.cumsum(lengths) - lengths
            many = is_many(p)
            order = np.flatnonzero(~many)
            order = order[np.argsort(p["anchor"][order])]
            yield rows_of([
                (k, _packed([p[c][own] for c in SENT]), zstandard.compress(data[ragged(at[own], lengths[own])].tobytes(), 1))
                for k, part in by_bucket(p["anchor"][order], buckets) for own in [order[part]]])
            many = np.flatnonzero(many)
            for first in range(0, len(many), SPREAD):
                own = many[first : first + SPREAD]
                strings = _strings({c: p[c][own] for c in SENT}, data[ragged(at[own], lengths[own])])
                order, later = _first_of_kind(strings["anchor"], strings["content"], strings["id"])
                gone, left = order[later], order[~later]
                done = _spans(*(strings[c][gone] for c in ("id", "check", "start")), strings["start"][gone] + LENGTH)
                n = len(done["id"])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32) % buckets), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), *done.values()], schema=schema)
                dealt = mixed(strings["content"][left])
                again = np.argsort(dealt)
                yield rows_of([(k, _packed([strings[c][left[again[part]]] for c in STRING]), None) for k, part in by_bucket(dealt[again], buckets)])

    return texts.mapInArrow(send, "bucket int, passages binary, bytes binary, id long, check long, spans binary")


def _compare_sent(table: pa.Table) -> pa.Table:
    """Removed spans: those that are settled, and those of the passages and strings that tasks have sent."""
    settled, single = pa.compute.is_null(table.column("passages")), pa.compute.is_null(table.column("bytes"))
    found = [table.filter(settled).select(["id", "check", "spans"])]
    if len(strings := table.filter(pa.compute.and_not(single, settled))):
        anchor, content, ids, checks, starts = _unpacked(strings.column("passages"), len(STRING))
        order, later = _first_of_kind(anchor, content, ids)
        gone = order[later]
        found.append(pa.table(_spans(ids[gone], checks[gone], starts[gone], starts[gone] + LENGTH), schema=found[0].schema))
    if len(passages := table.filter(pa.compute.invert(single))):
        found.append(_compare_texts(passages).cast(found[0].schema))
    return pa.concat_tables(found)


def _compare_texts(table: pa.Table) -> pa.Table:
    """Removed spans of the passages that tasks have sent for some anchors."""
    anchor, ids, checks, starts, ends = _unpacked(table.column("passages"), len(SENT))
    data = b"".join(zstandard.decompress(x.as_buffer()) for x in table.column("bytes"))
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    passage, strings = np.repeat(np.arange(len(ids)), counts), ragged(at, counts)
    owner, found = ids[passage].tolist(), []
    for equal in sort_strings(data, strings, np.unique(anchor, return_inverse=True)[1][passage]):
        if len(equal) > 1:
            least = min(owner[k] for k in equal)
            found += [k for k in equal if owner[k] > least]
    k = np.array(found, np.int64)
    begin = starts[passage[k]] + strings[k] - at[passage[k]]
    return pa.table(_spans(ids[passage[k]], checks[passage[k]], begin, begin + LENGTH))


def _packed_texts(texts: DataFrame) -> DataFrame:
    """Rows (bucket, names, bytes) of many whole texts each: compressed together, they take far less room on their way."""
    schema = pa.schema([("bucket", pa.int32()), ("names", pa.binary()), ("bytes", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            bucket = table.column("bucket").to_numpy()
            order = np.argsort(bucket, kind="stable")
            data, offsets = text_bytes(table.column("text"))
            lengths, ids, checks = np.diff(offsets), table.column("id").to_numpy(), table.column("check").to_numpy()
            out = []
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                text = b"".join(data[offsets[k] : offsets[k + 1]] for k in own.tolist())
                out.append((int(bucket[own[0]]), _packed([ids[own], checks[own], lengths[own]]), zstandard.compress(text, 3)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

        for batch in batches:
            for first, end, data, _ in slices(batch.column("text"), TEXT_HELD):
                held.append(batch.slice(first, end - first))
                size += len(data)
                if size > TEXT_HELD:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return texts.mapInArrow(pack, "bucket int, names binary, bytes binary")


def _packed_spans(spans: DataFrame) -> DataFrame:
    """Rows (bucket, names) of the removed spans of many documents each, from rows (bucket, id, check, spans)."""
    schema = pa.schema([("bucket", pa.int32()), ("names", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            runs = np.frombuffer(b"".join(table.column("spans").to_pylist()), np.int64).reshape(-1, 2)
            counts = pa.compute.binary_length(table.column("spans")).to_numpy() // 16
            bucket, ids, checks = (np.repeat(table.column(c).to_numpy(), counts) for c in ("bucket", "id", "check"))
            order = np.lexsort((runs[:, 0], checks, ids, bucket))
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            return pa.RecordBatch.from_arrays([
                pa.array([bucket[own[0]] for own in parts], pa.int32()),
                pa.array([_packed([ids[own], checks[own], runs[own, 0], runs[own, 1]]) for own in parts], pa.binary())], schema=schema)

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size > HELD:
                yield rows()
                held, size = [], 0
        if held:
            yield rows()

    return spans.mapInArrow(pack, "bucket int, names binary")


def _cut(table: pa.Table) -> pa.Table:
    """The documents of a bucket without their removed spans."""
    whole = pa.compute.is_valid(table.column("bytes"))
    spans, gone = table.filter(pa.compute.invert(whole)), {}
    if len(spans):
        found = _spans(*_unpacked(spans.column("names"), 4))
        gone = dict(zip(zip(found["id"].to_pylist(), found["check"].to_pylist(), strict=True), found["spans"].to_pylist(), strict=True))
    names, sizes, removed, kept = [], [], [], []
    texts = table.filter(whole)
    for packed_names, packed_bytes in zip(texts.column("names"), texts.column("bytes"), strict=True):
        ids, checks, lengths = _unpacked([packed_names], 3).tolist()
        data, at = zstandard.decompress(packed_bytes.as_buffer()), 0
        for doc, check, length in zip(ids, checks, lengths, strict=True):
            runs = np.frombuffer(gone.get((doc, check), b""), np.int64)
            edges = [0, *runs.tolist(), length]
            names.append(doc)
            sizes.append(length)
            removed.append(runs)
            kept.append(b"".join(data[at + a : at + b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            at += length
    return pa.table({
        "id": pa.array(names, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, removed (start and end of each removed run of bytes) and kept (the other bytes)."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(1 << 16)).alias("check"))
    share, buckets, most = docs.sparkSession.sparkContext.broadcast, bucket_count(docs), KINDS
    named = _compare_in_tasks(texts, share(mark_repeated(texts, _anchors)), buckets, most)
    compared = stored(named.groupBy("bucket").applyInArrow(
        lambda table: _compare_names(table, buckets, most), "id long, check long, spans binary, bucket int, field binary"))
    unlike = share(gathered(compared.where("field IS NOT NULL").select("bucket", "field"), buckets))
    sent = _send_texts(texts, unlike, buckets)
    spans = compared.where("field IS NULL").select("id", "check", "spans").union(
        sent.groupBy("bucket").applyInArrow(_compare_sent, "id long, check long, spans binary"))
    homes = HOMES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home = F.pmod(F.xxhash64("id", "check"), F.lit(homes)).cast("int").alias("bucket")
    whole = _packed_texts(texts.fillna(int(NO_ID), "id").select(home, "id", "check", "text"))
    met = whole.unionByName(_packed_spans(spans.select(home, "id", "check", "spans")), allowMissingColumns=True)
    found = met.groupBy("bucket").applyInArrow(_cut, "id long, n_bytes long, removed array<long>, kept binary")
    return found.select(F.nullif("id", F.lit(int(NO_ID))).alias(id_col), "n_bytes", "removed", "kept")
