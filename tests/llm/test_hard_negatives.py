"""Hard negatives against all products, and the tree that spares most of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkit.llm import hard_negatives, queries


def expected(rows, is_anchor, positives=5, negatives=10, scale=256):
    kept = [(k, l, [int(np.floor(float(x) * scale)) for x in v]) for k, v, l in rows
            if None not in (k, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, _, v in kept), default=0)
    vectors = np.array([v + [0] * (width - len(v)) for _, _, v in kept], dtype=np.int64).reshape(len(kept), width)
    out = []
    for (key, label, _), vector in zip(kept, vectors):
        if not is_anchor(key):
            continue
        ranked = sorted((-int(s), k, l) for s, (k, l, _) in zip(vectors @ vector, kept))
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != key][:positives]:
            fits = [(-n, k) for n, k, l in ranked if l != label and k != key and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(key, positive, i + 1, k, -p, n) for i, (n, k) in enumerate(fits[:negatives])]
    return sorted(out)


def of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_whole_tables_equal_all_products(spark, tables, folder):
    table = spark.read.parquet(tables(folder) + "/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [(k, v, l if l is None or k is None or k % 7 else (l + 1) % 10) for k, v, l in map(tuple, table.collect())]
    got = of(queries.mined_negatives(spark, tables(folder)))
    assert got == expected(rows, lambda k: k % 100 == 0) and got


def test_several_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(1)
    rows = [(i % 150, rng.normal(size=3).round(1).tolist(), int(rng.integers(0, 3))) for i in range(170)]
    rows += [(None, [1.0, 0.0, 0.0], 1), (200, None, 1), (201, [1.0, None, 0.0], 1), (202, [float("nan")] * 3, 1),
             (203, [1.0, 0.0, 0.0], None), (204, [], 1), (205, [2.0], 2), (206, [0.0, 0.0, 0.0], 0), (210, [1e300, 0.0, 0.0], 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS key", "2 AS block")
    got = of(hard_negatives.hard_negatives(table.where("vec_id is null or vec_id < 210"), F.col("vec_id") % 10 == 0))
    assert got == expected([r for r in rows if r[0] != 210], lambda k: k % 10 == 0)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() > 0
    assert of(hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0)) == []


def test_tree_spares_most_products_of_grouped_vectors():
    rng = np.random.default_rng(2)
    middles = rng.integers(-3000, 3000, (60, 16))
    vectors = middles[rng.integers(0, 60, 20_000)] + rng.integers(-60, 60, (20_000, 16))
    labels, ids = rng.integers(0, 5, 20_000), np.arange(20_000)
    tree, asked = hard_negatives.CoverTree(vectors), np.arange(0, 20_000, 400)
    scores = vectors[asked] @ vectors.T
    high = (scores.max(axis=1) * 0.7).astype(np.int64)
    query = {"key": ids[asked], "label": labels[asked], "vector": vectors[asked], "low": high // 2, "high": high}
    got, score, row, compared = hard_negatives.search(tree, ids, labels, query, 10, False)
    for i, a in enumerate(asked):
        fits = (labels != labels[a]) & (scores[i] <= high[i]) & (scores[i] >= high[i] // 2)
        want = sorted(zip(-scores[i][fits], ids[fits]))[:10]
        assert list(zip(-score[got == i], row[got == i])) == want
    assert compared < scores.size / 3
