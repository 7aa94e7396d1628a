"""Clusters against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from starloom.llm.clustering import approaches, cluster_vectors, whole_vectors


def plain(ids, x, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())[:clusters]
    centroids = x[first].copy()
    for left in range(rounds, -1, -1):
        every = np.square(x[:, None] - centroids).sum(axis=2)
        nearest = every.argmin(axis=1)
        if left:
            for c in set(nearest):
                own = x[nearest == c]
                centroids[c] = own.sum(axis=0) // len(own)
    return nearest, every.min(axis=1), centroids


@pytest.mark.parametrize("size", [1, 1 << 18])  # the larger numbers need whole-number products
def test_clusters_match_a_full_search(spark, size):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (900, 4)) * 0.25 * size
    x[100:300] = x[100]  # repeated vectors and tied distances
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, cluster int")
    state, centroids = cluster_vectors(whole_vectors(table, 4), clusters=12)
    rows = sorted(state.collect(), key=lambda r: r.vec_id)
    nearest, distance, wanted = plain(range(900), np.floor(x * 256).astype(np.int64), 12, 5)
    assert centroids.tolist() == wanted.tolist()
    assert [r.cluster for r in rows] == nearest.tolist() and [r.distance for r in rows] == distance.tolist()


def test_no_vector_sees_a_centroid_come_nearer_than_the_bound():
    rng = np.random.default_rng(2)
    for _ in range(200):
        old = rng.standard_normal((5, 3))
        new = old + rng.standard_normal((5, 3)) * rng.choice([0, 0.1, 2], (5, 1))
        radius = rng.random(5) * 2
        bound = approaches(old, new, radius)
        assert (bound <= np.sqrt(np.square(new - old).sum(axis=1)).max() + 1e-5).all()
        for c in range(5):
            ball = rng.standard_normal((500, 3))
            ball *= radius[c] * rng.random((500, 1)) ** 0.2 / np.linalg.norm(ball, axis=1, keepdims=True)
            far = [np.linalg.norm(old[c] + ball - p[:, None], axis=2) for p in (old, new)]
            nearer = np.delete(far[0] - far[1], c, axis=0)
            assert nearer.max() <= bound[c]


def test_bounds_save_comparisons():
    old = np.array([[0.0, 0.0], [10.0, 0.0]])
    assert approaches(old, np.array([[0.0, 0.0], [11.0, 0.0]]), np.array([1.0, 1.0]))[0] < 1e-5  # moved away
    assert approaches(old, np.array([[0.0, 0.0], [10.0, 1.0]]), np.array([1.0, 1.0]))[0] < 0.2   # moved across


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    state, centroids = cluster_vectors(whole_vectors(table, 2))
    assert [tuple(r) for r in state.collect()] == [(1, [128, 256], 0, 0)] and centroids.tolist() == [[128, 256]]
    assert cluster_vectors(whole_vectors(table.limit(0)))[0].count() == 0
