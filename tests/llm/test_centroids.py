"""Centroid clustering against plain integers in Python, and the curve's order."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np

from playlake.llm import centroids, queries
from tests.conftest import data_dir


def plain_clusters(rows, k, rounds, dims, scale, seed):
    """{id: (cluster, distance)}, the inertia of each cluster, and the centroids, one vector at a time."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    means = [v for i, v in sorted(kept, key=lambda r: sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(means)), key=lambda c: (far(v, means[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for c in range(len(means)):
            if mine := [v for (_, v), o in zip(kept, own, strict=True) if o == c]:
                means[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return {i: (nearest(v), far(v, means[nearest(v)])) for i, v in kept}, means


def check(found, rows, k=8, rounds=10, dims=64, scale=1024, seed=3):
    want, means = plain_clusters(rows, k, rounds, dims, scale, seed)
    assert sorted(r[0] for r in found) == sorted(want)
    inertia = {c: sum(d for o, d in want.values() if o == c) for c in range(k)}
    for r in found:
        assert (r.cluster, r.distance) == want[r[0]]
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


def test_curve_visits_every_point_by_steps_of_one():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        place = centroids.hilbert_order(grid, bits)
        assert np.array_equal(np.sort(place), np.arange(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(1)
    alone = 0
    for _ in range(500):
        means = rng.integers(-20, 20, (6, 3))
        box = np.sort(rng.integers(-20, 20, (2, 3)), 0)
        points = rng.integers(box[0], box[1] + 1, (50, 3))
        near = centroids.candidates(box[0], box[1], means)
        assert set(centroids.distances(points, means).argmin(1)) <= set(near)
        alone += len(near) == 1
    assert alone


def test_odd_rows_with_clashing_columns(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(5, 4))
    rows = [(i, (middles[i % 5] + rng.normal(size=4) / 5).tolist()) for i in range(600)]
    rows += [(600, None), (601, []), (602, [1.0] * 3), (603, [1.0, None, 1.0, 1.0]), (604, [math.nan] * 4), (605, [0.0, math.inf, 0.0, 0.0]), (606, [-30000.5, 30000.0, 0.1, 9.0])]
    rows += [(700 + i, [0.25, 0.25, -0.25, 0.0]) for i in range(300)]
    df = spark.createDataFrame([(v, i, 1, "x") for i, v in rows], "embedding array<double>, vec_id long, cluster int, place string")
    found = centroids.cluster_vectors(df.repartition(5), k=6, rounds=4, dims=4)
    check(found.collect(), rows, k=6, rounds=4, dims=4)
    few = centroids.cluster_vectors(df.where("vec_id < 3"), dims=4)
    check(few.collect(), rows[:3], dims=4)
    assert centroids.cluster_vectors(df.limit(0), dims=4).collect() == []


def test_embeddings_table(spark):
    path = data_dir("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    check(queries.embedding_clusters(spark, path).collect(), rows)
    assert queries.embedding_clusters(spark, data_dir("odd")).where("distance IS NULL").count() == 0
