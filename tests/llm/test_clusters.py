"""Clusters against plain k-means on whole numbers."""

import hashlib

import numpy as np
import pytest

from dataward.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centroids = vectors[order]

    def squared():
        return ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        near = squared().argmin(axis=1)
        for j in range(len(centroids)):
            if (near == j).any():
                centroids[j] = vectors[near == j].sum(axis=0) // (near == j).sum()
    return sorted(zip(ids.tolist(), squared().argmin(axis=1).tolist(), squared().min(axis=1).tolist())), centroids


def grouped(seed, groups, each, spread, dimensions=3):
    """Vectors made up for the test, around some centers."""
    rng = np.random.default_rng(seed)
    centers = rng.integers(-1000, 1000, (groups, dimensions))
    vectors = np.repeat(centers, each, axis=0) + rng.integers(-spread, spread + 1, (groups * each, dimensions))
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize("k, rounds, spread", [(5, 4, 30), (8, 2, 800), (1, 2, 50), (40, 3, 0)])
def test_same_as_plain_clustering(spark, k, rounds, spread):
    rows = grouped(k, 6, 40, spread)
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<int>"), k, rounds)
    expected, means = plain(rows, k, rounds)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == means.tolist()


def test_only_due_vectors_are_compared_again(spark, tmp_path):
    rows = grouped(3, 6, 200, 3)
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>").selectExpr("*", "-1 AS cluster")
    centroids = np.array([v for _, v in rows[::200]])
    heap = clusters.GapHeap(str(tmp_path))
    heap.push(clusters._look(vectors, centroids, np.zeros(6)))
    assert heap.pop(np.full(6, 10.0)).count() == 0 and heap.all().count() == len(rows)
    far = np.array([10_000.0, *np.zeros(5)])
    assert heap.pop(np.maximum(far, 10.0)).count() == 200 and heap.all().count() == len(rows) - 200


def test_odd_vectors(spark):
    good = [0.5] * 63 + [-0.51]
    odd = [None, [], good[1:], [*good[1:], None], [*good[1:], float("nan")], [*good[1:], float("inf")], [*good[1:], 1e30]]
    rows = [(1, good, "x"), (1, good, "x"), *((i, v, "x") for i, v in enumerate(odd, 2))]
    kept = clusters.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [(r.vec_id, r.vector) for r in kept.collect()] == [(1, [32] * 63 + [-33])] * 2
    found, centroids = clusters.cluster_vectors(kept)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] * 2 and len(centroids) == 2
    assert clusters.cluster_vectors(kept.limit(0))[0].count() == 0


def test_inertia_adds_up(spark, sf001):
    found = clusters.embedding_clusters(spark, sf001).collect()
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster) for r in found[:20])
