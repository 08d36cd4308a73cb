"""Clusters of small made-up vectors against plain k-means on Python integers."""

import hashlib
import math
import random

import numpy as np

from ebbflow.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def plain_clusters(rows, count, rounds, dims, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, vs in groups.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {k: sum(d for _, c, d in placed if c == k) for _, k, _ in placed}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, k, d in placed), key=str)


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(5)
    # Few different values, so that many distances are equal.
    rows = [(i, [rng.choice((-2, -1, 0, 1, 3)) / 256 for _ in range(4)], "x", None) for i in range(300)]
    rows += [(i, [rng.gauss(0, 1) for _ in range(4)], None, "y") for i in range(300, 500)] + rows[:40]
    rows += [(600, None, None, None), (601, [], None, None), (602, [0.5] * 5, None, None), (603, [0.5, None, 0.5, 0.5], None, None)]
    rows += [(604, [0.5, math.nan, 0.5, 0.5], None, None), (605, [0.5, math.inf, 0.5, 0.5], None, None), (None, [0.1, 0.2, 0.3, 0.4], None, None)]
    got = clustering.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), count=9, rounds=3, dimensions=4).collect()
    assert sorted(map(tuple, got), key=str) == plain_clusters(rows, 9, 3, 4, clustering.SEED)


def test_walk_finds_the_same_as_all_distances():
    rng = np.random.default_rng(1)
    for spread in (2, 300):
        centroids, vectors = rng.integers(-spread, spread, (40, 64)), rng.integers(-spread, spread, (3000, 64))
        found, distance = clustering.SortedCentroids(centroids).nearest(vectors)
        every = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    assert clustering.cluster(spark.createDataFrame([], SCHEMA)).collect() == []
    one = clustering.cluster(spark.createDataFrame([(1, [1e300, -1e300], None, None)], SCHEMA), dimensions=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in one] == [(1, 0, 0, 0)]
