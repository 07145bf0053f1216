"""Helpers shared by the corpus operators: stored intermediates and byte-level views of Arrow text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from playlake.sources.lake import shared_work_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """`df` written as Parquet to the session's shared folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, start
    from the stored rows.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, *fields: tuple[str, T.DataType]) -> T.StructType:
    """The schema of `df` followed by `fields`."""
    return T.StructType([*df.schema.fields, *(T.StructField(n, t) for n, t in fields)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about `limit` bytes: (first row, end row, bytes, offsets). A longer row comes alone."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """Finds the words of many texts at once and gives each a 64-bit hash; A-Z count as a-z.

    `is_word` says for each of the 256 byte values whether it belongs to words.
    """

    def __init__(self, is_word: np.ndarray):
        self.is_word = is_word
        folded = np.arange(256)
        folded[65:91] += 32
        codes = mixed(folded.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        self.codes = np.where(is_word, codes, np.uint64(0))
        self.powers = np.ones(1, np.uint64)

    def _powers(self, n: int) -> np.ndarray:
        if n > len(self.powers):
            steps = np.full(max(n, 64), 0x100000001B3 * 0x9E3779B1 % (1 << 64) | 1, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
        return self.powers

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word, n+1 offsets of the rows' words)."""
        inside = self.is_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        first[heads] = inside[heads]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        spans = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
        values = self.codes[data[starts[0] :]] * self._powers(int(spans.max()))[place]
        return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def not_white_space() -> np.ndarray:
    """Byte table of words that end only at ASCII white space."""
    table = np.ones(256, bool)
    table[list(WHITE_SPACE.encode())] = False
    return table


def ascii_letters_and_digits() -> np.ndarray:
    """Byte table of words of ASCII letters, digits and anything outside ASCII."""
    table = np.zeros(256, bool)
    table[128:] = True
    table[48:58] = table[65:91] = table[97:123] = True
    return table


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each of many runs, one run after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def shingles(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `n` words of each row, and the row offsets; a shorter row is one shingle, if not empty."""
    counts = np.diff(offsets)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at, room = ragged(offsets[:-1], made), np.repeat(np.minimum(counts, n), made)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mixed(out * np.uint64(3) + np.where(k < room, padded[at + k], np.uint64(k)))
    return out, np.concatenate([[0], np.cumsum(made)])
