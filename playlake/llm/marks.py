"""A bit field of fixed size that says which 64-bit hashes may occur more than once in a corpus.

The tasks sort their hashes and send them by their first bits, so each group
that is compared holds one range of hashes, and a hash that very many texts
share is sent once by each task. A wrong mark is possible (two hashes in the
same place of the field), a missing one isn't, so marks only ever save work.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The field takes 2 ** FIELD_BITS bits, 32 MB.
FIELD_BITS = 28
#: Hashes that a task gathers before it sends them.
HELD = 2_000_000


def bucket_count(df: DataFrame) -> int:
    """A power of two several times the session's shuffle partitions."""
    return 1 << max(4, (8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def by_bucket(ordered: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Ranges of ascending hashes whose first bits are the same."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    edges = np.searchsorted(ordered, np.arange(1, buckets).astype(np.uint64) << shift).tolist()
    for k, (a, b) in enumerate(zip([0, *edges], [*edges, len(ordered)], strict=True)):
        if a < b:
            yield k, slice(a, b)


def mark_repeated(texts: DataFrame, hashes_of: Callable[[Iterator[pa.Array]], Iterator[np.ndarray]]) -> np.ndarray:
    """The field for the hashes that `hashes_of` makes of the texts (columns of them) of each task."""
    buckets = bucket_count(texts)
    first_bits = buckets.bit_length() - 1
    schema = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("more", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            rows = list(by_bucket(found, buckets))
            rest = ((found << np.uint64(first_bits)) >> np.uint64(32)).astype(np.uint32)
            return pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in rows], pa.int32()), pa.array([rest[part].tobytes() for _, part in rows], pa.binary()),
                pa.array([np.packbits(times[part] > 1).tobytes() for _, part in rows], pa.binary())], schema=schema)

        count = 0
        for found in hashes_of(b.column("text") for b in batches):
            held.append(found)
            count += len(found)
            if count > HELD:
                yield summed()
                count = 0
        if count:
            yield summed()

    size = 1 << FIELD_BITS - first_bits

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("hashes")]
        more = [p[np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(p)).astype(bool)] for x, p in zip(table.column("more"), parts, strict=True)]
        found = np.sort(np.concatenate([*parts, *more]))
        field = np.zeros(size, bool)
        field[found[1:][found[1:] == found[:-1]] >> np.uint32(32 - FIELD_BITS + first_bits)] = True
        return pa.table({"bucket": table.column("bucket")[:1], "field": pa.array([packed(field)], pa.binary())})

    compared = (
        texts.select("text").mapInArrow(gather, "bucket int, hashes binary, more binary")
        .groupBy("bucket").applyInArrow(compare, "bucket int, field binary"))
    return gathered(compared, buckets)


def packed(field: np.ndarray) -> bytes:
    """Part of a field as compressed bits: with few marks it is small, however many parts a task sends."""
    return zlib.compress(np.packbits(field).tobytes(), 1)


def gathered(parts: DataFrame, buckets: int) -> np.ndarray:
    """The whole field from its `packed` parts, rows (bucket, field); missing parts have no marks."""
    marks = np.zeros((buckets, (1 << FIELD_BITS) // buckets // 8), np.uint8)
    for row in parts.toLocalIterator():
        marks[row.bucket] = np.frombuffer(zlib.decompress(row.field), np.uint8)
    return marks.reshape(-1)


def is_marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - FIELD_BITS)).astype(np.int64)
    return marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
