"""Whole-number clustering against a plain version. The vectors are made up."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from lectern.llm.centroids import cluster_vectors, nearest, transform


def plain_clusters(rows, clusters=8, rounds=10):
    kept = [(key, [math.floor(1024 * x) for x in vector]) for key, vector in rows
            if vector is not None and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector)]
    chosen = sorted((sha256(f"3:{key}".encode()).hexdigest(), v) for key, v in kept if key is not None)
    centroids = [v for _, v in chosen[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == i) for i in range(len(centroids))]
    return [(key, c, d, inertia[c], sum(inertia), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (key, _), (d, c) in zip(kept, found)]


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.4 * rng.normal(size=64)]) for i in range(240)]
    rows += [(0, rows[0][1]), (240, rows[5][1]), (None, rows[9][1]), (241, None), (242, []), (243, [1.0] * 63), (244, [1.0] * 65),
             (245, [None, *[1.0] * 63]), (246, [math.nan, *[1.0] * 63]), (247, [math.inf] * 64), (248, [0.0] * 64), (249, [5000.0] * 64)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, cluster string, key int")
    assert sorted(map(repr, map(tuple, cluster_vectors(df).collect()))) == sorted(map(repr, plain_clusters(rows)))
    few = df.where("vec_id IN (3, 4)")
    assert sorted(map(tuple, cluster_vectors(few).collect())) == sorted(plain_clusters(rows[3:5]))
    assert cluster_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [3, 2000, 1 << 26])
def test_progressive_search_finds_the_nearest_and_the_first_of_equals(spread):
    rng = np.random.default_rng(spread)
    vectors, centroids = rng.integers(-spread, spread, (500, 64)), rng.integers(-spread, spread, (9, 64))
    centroids[5] = centroids[2]
    vectors[:3] = centroids[5]
    whole = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest(vectors, centroids)
    assert (cluster == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()


def test_transform_lists_coarse_sums_first_and_keeps_distances():
    vectors = np.arange(128).reshape(2, 64) ** 2 % 97
    coefs = transform(vectors)
    assert (coefs[:, 0] == vectors.sum(axis=1)).all()
    assert (coefs[:, 1] == vectors[:, :32].sum(axis=1) - vectors[:, 32:].sum(axis=1)).all()
    assert ((coefs[0] - coefs[1]) ** 2).sum() == 64 * ((vectors[0] - vectors[1]) ** 2).sum()
