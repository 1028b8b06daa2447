"""Similar vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from streamkit.llm import queries
from streamkit.llm.embeddings import join_intervals, similar_vectors

from .test_simhash import groups_of


def brute_force(vectors: dict[int, list], min_cosine=0.9):
    valid = {i: np.array(v, dtype=float) for i, v in vectors.items()
             if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = list(valid)
    unit = np.array([valid[i] / np.abs(valid[i]).max() for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= min_cosine
    pairs = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i != j]
    low = groups_of(pairs, vectors)
    links = {i: 0 for i in vectors}
    for a, _ in pairs:
        links[a] += 1
    return {(i, links[i], low[i], low[i] == i) for i in vectors}


def test_whole_tables(spark, tables):
    for name in ("sf0.01", "odd"):
        rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables(name)}/embeddings.parquet").collect()}
        assert {tuple(r) for r in queries.similar_embeddings(spark, tables(name)).collect()} == brute_force(rows)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [None, 1.0]),
            (8, [float("inf"), 1.0]), (9, []), (10, [0.0, -1.0]), (11, [1.0, 0.45]), (12, [1e300, 1.1e300])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in similar_vectors(frame).collect()} == brute_force(dict(rows))
    more = frame.union(spark.createDataFrame([(None, [1.0, 0.0]), (13, [1.0, 0.0, 0.0])], frame.schema))
    by_id = {r.vec_id: r for r in similar_vectors(more).collect()}
    assert (by_id[None].n_links, by_id[13].n_links, by_id[1].n_links) == (0, 0, 3)
    assert similar_vectors(frame.limit(0)).count() == 0


def test_every_length_is_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [5.0]), (7, [1.0]), (8, [-1.0])]
    got = {tuple(r) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True),
                   (7, 1, 6, False), (8, 0, 8, True)}


def test_intervals_give_every_link_once():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 12))
    vectors = centres[rng.integers(0, 300, 5000)] + rng.normal(size=(5000, 12)) * 0.2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors[np.lexsort(np.floor(vectors / 0.45).T[::-1])]
    whole = {"id": np.arange(5000), "copies": np.ones(5000, dtype=np.int64), "vector": vectors}
    near = vectors @ vectors.T >= 0.9
    parts = [{k: v[s] for k, v in whole.items()} for s in (slice(2100), slice(2100, None))]
    for runs in ([(whole, None)], [(parts[0], None), (parts[1], None), (parts[0], parts[1])]):
        links = np.zeros(5000, dtype=np.int64)
        for a, b in runs:
            for ids, _, copies in join_intervals(a, b, 0.9):
                np.add.at(links, ids, copies.astype(np.int64))
        assert np.array_equal(links, near.sum(axis=1) - 1)
