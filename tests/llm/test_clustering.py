"""Clusters against a plain loop over all centroids, and the bounds that spare most distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from streamkit.llm import clustering, queries


def expected(rows, clusters=16, rounds=3, scale=64, dimensions=64, seed=1):
    kept = [(k, [int(np.floor(float(x) * scale)) for x in v]) for k, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    digest = lambda k: "~" if k is None else hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    if not kept:
        return [], []
    vectors = np.array([v for _, v in kept], dtype=np.int64)

    def assign():
        apart = np.stack([((vectors - np.array(c)) ** 2).sum(axis=1) for c in centroids], axis=1)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assign()
        for c in range(len(centroids)):
            members = vectors[cluster == c]
            if len(members):
                centroids[c] = [int(s) // len(members) for s in members.sum(axis=0)]
    cluster, distance = assign()
    return sorted(((k, int(c), int(d)) for (k, _), c, d in zip(kept, cluster, distance)), key=repr), centroids


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS vector", "1 AS cluster")
    got, centroids = clustering.cluster_vectors(table, **options)
    return sorted(map(tuple, got.collect()), key=repr), centroids


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_whole_tables_equal_the_loop(spark, tables, folder):
    got = queries.clustered_embeddings(spark, tables(folder)).collect()
    rows = [tuple(r) for r in spark.read.parquet(tables(folder) + "/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centroids = expected(rows)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=repr) == want
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    for r in got:
        assert r.centroid_sha256 == digests[r.cluster]
        assert r.inertia == sum(d for _, _, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-3.0, 0.01]), (4, [-3.0, 0.02]), (None, [9.0, 9.0]),
            (5, None), (6, []), (7, [1.0]), (8, [1.0, None]), (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [0.0, 0.0])]
    for clusters in (1, 2, 3, 50):
        assert found(spark, rows, clusters=clusters, dimensions=2) == expected(rows, clusters=clusters, dimensions=2)
    assert found(spark, [], dimensions=2) == ([], [])
    assert found(spark, [(1, [1e300, -1e300])], dimensions=2)[0] == [(1, 0, 0)]


def test_bounds_enclose_distances_and_spare_most_of_them():
    rng = np.random.default_rng(5)
    middles = rng.integers(-400, 400, (30, 24))
    vectors = (middles[rng.integers(0, 30, 3000)] + rng.integers(-15, 15, (3000, 24))).astype(np.int64)
    simplex = clustering.SimplexProjection(vectors[rng.choice(3000, 12, replace=False)].astype(float))
    a, b = simplex.apexes(vectors.astype(float)), simplex.apexes(middles.astype(float))
    low, high = clustering.bounds(a, b)
    exact = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (low <= exact + 1e-3).all() and (exact <= high + 1e-3).all()
    cluster, distance, compared = clustering.nearest(vectors, a, middles, b)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 3
