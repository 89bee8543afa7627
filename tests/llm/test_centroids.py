"""Clusters of vectors against a plain search through all centroids."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest

from flotilla.llm.centroids import NearestCentroid, centroid_clusters, embedding_clusters


def plain_clusters(rows, clusters, rounds, size, scale):
    """Every distance measured in Python's whole numbers."""
    kept = [(i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [p for _, p in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in kept:
            groups.setdefault(nearest(p)[1], []).append(p)
        for k, own in groups.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, nearest(p)[1], nearest(p)[0]) for i, p in kept), centroids


def test_all_embeddings_match_the_plain_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, centroids = plain_clusters([(r.vec_id, r.embedding) for r in table], 16, 3, 64, 64)
    got = embedding_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)


@pytest.mark.parametrize("clusters", [1, 2, 7, 40])
def test_ties_repeats_and_odd_vectors(spark, clusters):
    rng = np.random.default_rng(3)
    # a coarse grid: many equal vectors and many centroids at equal distance
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(200)] + [(5, [0.0, 0.0, 1.0])]
    odd = [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 0.0]), (304, [float("nan"), 0.0, 0.0]),
           (305, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int, distance string")
    found, centroids = centroid_clusters(table, clusters, rounds=4, size=3, scale=1)
    want, plain = plain_clusters(rows, clusters, 4, 3, 1)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.collect()) == want
    assert centroids.tolist() == plain


def test_vectors_too_large_for_exact_distances_are_left_out(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1.0, -2.5]), (None, [1.0, 1.0])],
                                  "vec_id long, embedding array<double>")
    found, _ = centroid_clusters(table, 1, rounds=1, size=2, scale=1)
    assert sorted((r.vec_id or 0, r.point) for r in found.collect()) == [(0, [1, 1]), (2, [1, -3])]


def test_an_empty_table_has_no_clusters(spark):
    found, centroids = centroid_clusters(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(centroids) == 0


def test_settled_vectors_are_not_measured_again():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-10_000, 10_000, (20, 8))
    points = centroids[rng.integers(0, 20, 1000)] + rng.integers(-50, 50, (1000, 8))
    first = NearestCentroid(centroids)
    state = first.search(points, np.zeros(1000, int), np.ones(1000, int), np.full(1000, np.inf), np.full(1000, -np.inf))
    assert (first.distances(points, state[0]) == ((points[:, None] - centroids) ** 2).sum(2).min(1)).all()
    measured = []

    class Counting(NearestCentroid):
        def distances(self, points, near):
            measured.append(len(points))
            return super().distances(points, near)

    again = Counting(centroids + 1, centroids).search(points, *state)
    assert sum(measured) == 0
    assert (again[0] == state[0]).all()
