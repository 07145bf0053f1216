"""Exact centroid clustering (k-means over integers) with zone maps along a space-filling curve.

Vectors become integers, so all sums, means and distances are exact and do not
depend on how the rows are spread over tasks.

1. The vectors are turned, so that their first components lie in the space of
   the starting centroids: there, clusters differ. A Hilbert curve through these
   components puts the vectors in order, and blocks of neighbours are stored
   once, with their sum and their box: the smallest and largest value of each
   turned component.
2. In each round the box tells which centroids can be the nearest of any vector
   in the block: a centroid is out if another one is nearer to every point of
   the box. Blocks with one candidate add their stored sum; in the others, each
   vector is compared with the candidates, in whole numbers.
3. Tasks send one row of sums for each centroid, so a round moves next to no data.

Defined results: vectors that are null or have another number of components, a
null, NaN or infinite one, or one of 2**26 or more after scaling (its distances
could leave 64 bits) are left out; of equal distances the smaller centroid number
counts; centroids without vectors stay where they are; fewer vectors than
centroids start fewer centroids; repeated rows count each; null ids count as
empty ones; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.common import stored

#: Vectors of a block.
BLOCK = 128
#: The curve's dimensions, and the bits of each.
AXES, BITS = 8, 7
#: Components are smaller than this, so squared distances of up to 128 of them fit in 64 bits.
LIMIT = 1 << 26
#: With components below this, distances in doubles are exact too (for up to 128 of them), and faster.
EXACT = 1 << 21
#: Turned components are rounded; bounds allow for many times as much.
ROUNDING = 1e-9


def hilbert_order(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of integers of `bits` bits) on the Hilbert curve."""
    x = [column.astype(np.int64) for column in points.T]
    for b in range(bits - 1, 0, -1):  # undo the turns and reflections of the smaller cubes
        low = (1 << b) - 1
        for i in range(len(x)):
            turned = x[i] >> b & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for column in x:
            place = place << 1 | (column ^ flip) >> b & 1
    return place


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances (vectors x centroids), exact."""
    if not len(vectors) or max(np.abs(vectors).max(), np.abs(centroids).max()) < EXACT:
        a, b = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((vectors.astype(np.int64) - c) ** 2).sum(1) for c in centroids], 1)


def turn(starts: np.ndarray) -> np.ndarray:
    """A rotation (vectors @ turn) whose first components span the starting centroids."""
    return np.linalg.qr(np.concatenate([starts.T.astype(np.float64), np.eye(starts.shape[1])], 1))[0]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest one of a point in the box from `low` to `high`."""
    best = centroids[((centroids - (low + high) / 2) ** 2).sum(1).argmin()]
    # |x - best|^2 - |x - c|^2 is linear in x, so it is largest in a corner. Below 0, `best` is always nearer.
    slope = centroids - best
    terms = slope * (2 * np.where(slope > 0, high, low) - centroids - best)
    return np.flatnonzero(terms.sum(1) >= -ROUNDING * np.abs(terms).sum(1))


def _blocks(vectors: DataFrame, dims: int, scale: int, starts: np.ndarray, turned: np.ndarray) -> DataFrame:
    """Stored blocks of neighbouring vectors: ids, vectors (32-bit), low, high (doubles) and sums (64-bit)."""
    ids = f"`id` {dict(vectors.dtypes)['id']}"
    axes, reach = turned[:, : min(AXES, len(starts))], max(np.sqrt((starts.astype(np.float64) ** 2).sum(1).mean()), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _scaled(batch.column("vector").flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, dims)
            levels = ((np.clip(values @ axes / reach, -1, 1) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * dims), len(values), [None, pa.py_buffer(values.astype("<i4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hilbert_order(levels, BITS)), packed.cast(pa.binary())], ["id", "place", "vector"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(-1, dims)
            rows = range(0, len(values), BLOCK)
            if not rows:
                continue
            heads = np.array(rows)
            boxed = values @ turned
            merged = [np.minimum.reduceat(boxed, heads), np.maximum.reduceat(boxed, heads), np.add.reduceat(values.astype("<i8"), heads)]
            ids = pa.ListArray.from_arrays(pa.array([*rows, len(values)], pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([values[k : k + BLOCK].tobytes() for k in rows], pa.binary()), *(pa.array([x.tobytes() for x in m], pa.binary()) for m in merged)],
                ["ids", "vectors", "low", "high", "sums"])

    placed = vectors.mapInArrow(place, f"{ids}, place long, vector binary")
    # Ties of a place are split by id, so that very many equal vectors don't meet in one task.
    ordered = placed.repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place").select("id", "vector")
    return stored(ordered.mapInArrow(gather, f"ids array<{dict(vectors.dtypes)['id']}>, vectors binary, low binary, high binary, sums binary"))


def _scaled(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, turned: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a batch: its candidates, its vectors, and its sum."""
    means = centroids @ turned
    for vectors, low, high, sums in zip(*(batch.column(c) for c in ("vectors", "low", "high", "sums")), strict=True):
        near = candidates(np.frombuffer(low.as_buffer()), np.frombuffer(high.as_buffer()), means)
        yield near, np.frombuffer(vectors.as_buffer(), "<i4").reshape(-1, centroids.shape[1]), np.frombuffer(sums.as_buffer(), "<i8")


def _moved(blocks: DataFrame, centroids: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for near, vectors, sums in _assigned(batch, centroids, turned):
                if len(near) == 1:
                    counts[near[0]] += len(vectors)
                    totals[near[0]] += sums
                    continue
                own = near[distances(vectors, centroids[near]).argmin(1)]
                counts += np.bincount(own, minlength=k)
                for c in np.unique(own):
                    totals[c] += vectors[own == c].sum(0, dtype=np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    sums = blocks.drop("ids").mapInArrow(add, "cluster int, n long, sums array<long>")
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(F.sum("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(dims)))).collect():
        moved[row[0]] = np.array(row[2], np.int64) // row[1]
    return moved


def _nearest(blocks: DataFrame, centroids: np.ndarray, turned: np.ndarray, columns: str, rows_of: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """What `rows_of` makes of each batch of blocks, and the cluster and distance of each vector in it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for near, vectors, _ in _assigned(batch, centroids, turned):
                found = distances(vectors, centroids[near])
                own.append(near[found.argmin(1)])
                far.append(found.min(1))
            yield rows_of(batch, np.concatenate(own), np.concatenate(far))

    return blocks.mapInArrow(assign, columns)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    A component x counts as floor(scale * x). The `k` vectors with the smallest
    SHA-256 of "<seed>:<id>" are the first centroids, in this order. Each of the
    `rounds` assigns all vectors to their nearest centroids, which then move to
    the means of their vectors, rounded down; at last, vectors are assigned once more.
    Distances are squared; inertia is their sum, in the cluster and in all.
    centroid_sha256 is the digest of the final centroid's components, joined by commas.
    """
    out_of_range = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LIMIT / scale)
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where((F.size("vector") == dims) & ~F.exists("vector", out_of_range))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = [row.vector for row in kept.orderBy(mark, "vector").limit(k).collect()]
    centroids = _scaled(np.array(starts, np.float64).reshape(-1, dims), scale)
    types = dict(kept.dtypes)
    if not starts:
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_col}` {types['id']}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    turned = turn(centroids)
    blocks = _blocks(kept, dims, scale, centroids, turned)
    for _ in range(rounds):
        before, centroids = centroids, _moved(blocks, centroids, turned)
        if (before == centroids).all():  # further rounds change nothing
            break

    def sums(batch: pa.RecordBatch, own: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        used = np.unique(own)
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([int(far[own == c].sum()) for c in used], pa.int64())], ["cluster", "distance"])

    def rows(batch: pa.RecordBatch, own: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("ids").flatten(), pa.array(own, pa.int32()), pa.array(far, pa.int64())], ["id", "cluster", "distance"])

    spread = dict(_nearest(blocks.drop("ids"), centroids, turned, "cluster int, distance long", sums).groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, n, sum(spread.values()), digests[c]) for c, n in spread.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = _nearest(blocks, centroids, turned, f"id {types['id']}, cluster int, distance long", rows)
    return found.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
