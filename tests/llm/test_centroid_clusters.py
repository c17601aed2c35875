"""Exact clustering against a plain version of the same rounds, on vectors made up for these tests."""

import hashlib
import math

import numpy as np
import pytest

from blotter.llm.centroid_clusters import centroid_digest, cluster_vectors, nearest_centroids, rotated

SCHEMA = "vec_id long, embedding array<double>, cluster string, whole string"


def plain(rows, dim, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[place(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = [(i, *place(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    inertia = lambda j: sum(d for _, d, c in found if c == j)
    digest = lambda j: hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()
    return sorted((i, j, d, inertia(j), total, digest(j)) for i, d, j in found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    near = rng.standard_normal((9, 8)) * 2
    vectors = [(near[i % 9] + rng.standard_normal(8) * 0.3).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [None] * 8, [1.0] * 7, [0.5] * 8, [0.5] * 8]
    found = list(enumerate(vectors + odd + [vectors[0]] * 60))
    return found + [found[5]] * 3


@pytest.mark.parametrize("k,rounds,leading", [(12, 5, 3), (12, 0, 8), (1, 2, 1), (1000, 2, 4)])
def test_matches_plain_version(spark, rows, k, rounds, leading):
    table = spark.createDataFrame([(i, v, "c", "w") for i, v in rows], SCHEMA).repartition(4)
    got = cluster_vectors(table, "vec_id", "embedding", 8, k, rounds, leading=leading).withColumn("centroid", centroid_digest("centroid"))
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, k, rounds)


def test_filter_spares_most_comparisons():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 64))
    whole = centroids[rng.integers(0, 40, 1000)] + rng.integers(-60, 60, (1000, 64))
    axes = np.linalg.eigh(np.cov(whole.T))[1][:, ::-1][:, :16]
    best, distance, compared = nearest_centroids(whole, rotated(whole, axes), centroids, axes)
    exact = ((whole[:, None] - centroids) ** 2).sum(2)
    assert (best == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert compared < 1100


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []
