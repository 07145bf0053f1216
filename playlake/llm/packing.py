"""Packing documents into training sequences of fixed length, in their order.

The documents of a partition form one stream of token ids, each followed by an
end token. Dynamic programming chooses where the stream is cut into windows of
at most `length` ids, so that padding plus the penalties of the cuts is
smallest. Cuts are free between documents, cost a little between sentences and
more elsewhere. As the cost of a window is its unused rest, the best start for
each end is the minimum of (cost so far + position) over a sliding range,
which a monotone queue keeps, so the work grows with the number of possible
cuts. The last window of a partition is split at powers of two where that
saves more padding than the cuts cost: such sequences need no padding.

The ids are those of the tokenizers library. Most texts get them from tiktoken,
which gives the same ones faster; texts that it would treat otherwise (with
special tokens) or can't encode (with very long runs of white space) don't.

Nothing is shuffled, and a task holds about `BLOCK` ids at a time (or those of
its longest document).

Defined results: null text counts as empty, and an empty document is one piece
of one end token; repeated rows are packed each; an empty table gives no
pieces; other columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

LENGTH = 1024
END_ID = 0
#: Cost, in padded ids, of a cut between sentences and of one inside a sentence.
SENTENCE_CUT, INNER_CUT = 2, 12
#: Inside long sentences a cut is possible after so many ids.
INNER_STEP = 64
#: Ids for which cuts are chosen together.
BLOCK = 1 << 19

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken's pattern search gives up on runs of white space that are some hundred times longer than this.
LONG_RUN = 10_000
_LONG_RUN = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")


@lru_cache(2)
def full_tokenizer(tokenizer_text: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_text)


@lru_cache(2)
def special_tokens(tokenizer_text: str) -> re.Pattern[str] | None:
    """Finds the tokens that a tokenizer file adds to the byte pairs."""
    added = [re.escape(t["content"]) for t in json.loads(tokenizer_text)["added_tokens"]]
    return re.compile("|".join(added)) if added else None


def encode(text: str, bpe: tiktoken.Encoding, tokenizer_text: str) -> list[int]:
    """The ids that the tokenizer file gives for `text`."""
    special = special_tokens(tokenizer_text)
    if special and special.search(text) or len(text) >= LONG_RUN and _LONG_RUN.search(text):
        return full_tokenizer(tokenizer_text).encode(text, add_special_tokens=False).ids
    return bpe.encode_ordinary(text)


@lru_cache(2)
def encoder(ranks_text: bytes, tokenizer_text: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level BPE encoder from the text of its rank file, and which ids (with those of added tokens) end a sentence."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_text.splitlines())}
    ends = np.zeros(max(*ranks.values(), *(t["id"] for t in json.loads(tokenizer_text)["added_tokens"])) + 1, bool)
    ends[[i for token, i in ranks.items() if token[-1:] in (b".", b"!", b"?", b"\n") or token == "。".encode()]] = True
    return tiktoken.Encoding("bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Window ends from `places` (ascending, from 0, no gap over `length`): the cheapest way to the last place."""
    where, cost = places.tolist(), penalties.tolist()
    back = [0] * len(where)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # (cost so far + place, place, index), ascending
    for j in range(1, len(where)):
        here = where[j]
        while queue[0][1] < here - length:
            queue.popleft()
        best, _, back[j] = queue[0]
        reached = best + length + cost[j]  # = cost at the start + padding + penalty, + here
        while queue and queue[-1][0] >= reached:
            queue.pop()
        queue.append((reached, here, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def split_tail(start: int, end: int, length: int) -> list[int]:
    """Ends of the last window's parts: itself, or pieces whose sizes are powers of two if that is cheaper."""
    rest = end - start
    if rest & (rest - 1) == 0 or length - rest <= INNER_CUT * (rest.bit_count() - 1):
        return [end]
    ends, at = [], start
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return ends


class Stream:
    """Token ids waiting to be cut, and the documents that they come from."""

    def __init__(self, ends_sentence: np.ndarray, length: int, first_sequence: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, first_sequence
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[object, int, int]] = []  # (doc id, ids of it that are already cut off, all its ids)
        self.waiting = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.waiting += len(ids)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of all complete windows; of the rest too if it is the last call."""
        if not self.waiting:
            return
        ids = np.concatenate(self.ids)
        doc_ends = np.cumsum([total - gone for _, gone, total in self.docs])
        ends = np.flatnonzero(self.ends_sentence[ids]) + 1
        penalties = np.full(len(ids) + 1, INNER_CUT)
        penalties[ends], penalties[doc_ends], penalties[0] = SENTENCE_CUT, 0, 0
        places = np.unique(np.concatenate([[0], ends, doc_ends, np.arange(0, len(ids), INNER_STEP)]))
        cuts = choose_cuts(places, penalties[places], self.length)
        if last:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = split_tail(start, cuts[-1], self.length)
        elif len(cuts) > 1:
            cuts.pop()
        else:
            return
        stop = cuts[-1]
        window_starts = np.array([0, *cuts[:-1]])
        edges = np.unique(np.concatenate([window_starts, doc_ends[doc_ends < stop]]))
        of_doc, of_window = np.searchsorted(doc_ends, edges, "right"), np.searchsorted(window_starts, edges, "right") - 1
        doc_starts = np.concatenate([[0], doc_ends])
        for a, b, d, w in zip(edges.tolist(), [*edges[1:].tolist(), stop], of_doc.tolist(), of_window.tolist(), strict=True):
            doc_id, gone, total = self.docs[d]
            yield doc_id, gone + a - int(doc_starts[d]), b - a, total, self.sequence + w, a - int(window_starts[w]), ids[a:b].tobytes()
        self.sequence += len(cuts)
        d = int(np.searchsorted(doc_ends, stop, "right"))
        self.docs = self.docs[d:]
        if self.docs:
            doc_id, gone, total = self.docs[0]
            self.docs[0] = (doc_id, gone + stop - int(doc_starts[d]), total)
        self.ids, self.waiting = [ids[stop:].copy()], len(ids) - stop


def pack_documents(
    docs: DataFrame, ranks_path: str | None = None, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Returns the id, start (ids of the document before the piece), length,
    doc_tokens (with the end token), sequence_id, offset (in the sequence) and
    ids (little-endian unsigned 32-bit). `ranks_path` names the tokenizer's
    rank file, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR; it and the
    tokenizer file beside it (.json) are read here and sent along with the tasks.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as f, open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    fields = [(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType), *(T.StructField(*f) for f in fields), T.StructField("ids", T.BinaryType())])
    id_type = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}.get(source.schema["id"].dataType, pa.string())
    arrow = pa.schema([(id_col, id_type), *((n, pa.int64()) for n, _ in fields), ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, tokenizer = files.value
        bpe, ends = encoder(ranks, tokenizer)
        stream = Stream(ends, length, TaskContext.get().partitionId() << 36)
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow)
        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "", bpe, tokenizer)
                ids.append(END_ID)
                stream.add(doc_id.as_py(), np.array(ids, "<u4"))
                if stream.waiting >= BLOCK and (rows := list(stream.cut(last=False))):
                    yield table(rows)
        if rows := list(stream.cut(last=True)):
            yield table(rows)

    return source.mapInArrow(pack, schema)
