"""Similar vectors by an epsilon grid order join.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart; call that distance epsilon.
Vectors are turned so that their leading dimensions carry the most variance, put into
cells of width epsilon on those dimensions and sorted by cell.  The sorted sequence is
then joined with itself interval by interval: two intervals whose bounding boxes lie more
than epsilon apart hold no similar pair and are skipped, others are halved until small
enough to compare by a matrix product.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sort import global_sort_with_position
from .common import keep, small
from .components import connected_components

# Vectors that the principal dimensions are fitted on, at most (about).
FIT_VECTORS = 10_000
GRID_DIMENSIONS = 8
BLOCK_ROWS = 16_384
_LEAF = 1024
# Slack of the first comparison, which is made in single precision.
_SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a list column with lists of one length."""
    return _unit(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def principal_dimensions(classes: DataFrame, total: int) -> np.ndarray:
    """Rotation whose columns go from most to least variance, fitted on a bounded sample."""
    chance = F.pmod(F.xxhash64("class_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = classes.where(chance < FIT_VECTORS / total).orderBy("class_id").select("vector").collect()
    sample = _unit(np.array([r[0] for r in rows or classes.select("vector").take(1)], dtype=np.float64))
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance of the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.linalg.norm(gap))


def _near(a: np.ndarray, b: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which pairs reach the cosine: a fast product, and an exact one where that is too close to tell."""
    rough = a.astype(np.float32) @ b.astype(np.float32).T
    near = rough >= min_cosine
    x, y = np.nonzero(np.abs(rough - np.float32(min_cosine)) <= _SLACK)
    for k in range(0, len(x), 1 << 16):
        p, q = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
        near[p, q] = np.einsum("ij,ij->i", a[p], b[q]) >= min_cosine
    return near


def _lowest(near: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column reaches by following the pairs of ``near``."""
    low_a, low_b, before = ids_a, ids_b, None
    top = np.iinfo(np.int64).max
    while before is None or not np.array_equal(before, low_a):
        before = low_a
        low_b = np.minimum(low_b, np.where(near, low_a[:, None], top).min(axis=0))
        low_a = np.minimum(low_a, np.where(near, low_b, top).min(axis=1))
    return low_a, low_b


def join_intervals(a: dict[str, np.ndarray], b: dict[str, np.ndarray] | None, min_cosine: float):
    """Join two intervals of the sorted sequence, or one with itself when ``b`` is None.

    An interval has arrays ``id``, ``copies`` and ``vector`` (unit vectors on principal
    dimensions).  Yields arrays ``(id, lowest id reached, copies linked)`` for all that
    have a link; an id may appear several times.
    """
    epsilon = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    same = b is None
    b = a if same else b
    todo = [(0, len(a["id"]), 0, len(b["id"]))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        if i == i_end or j == j_end or same and j < i:
            continue
        va, vb = a["vector"][i:i_end], b["vector"][j:j_end]
        if _apart(va[:, :GRID_DIMENSIONS], vb[:, :GRID_DIMENSIONS]) > epsilon:
            continue
        if max(i_end - i, j_end - j) > _LEAF:
            # Both sides are halved alike, so parts of one interval are equal or disjoint.
            i_mid, j_mid = (i + i_end + 1) // 2, (j + j_end + 1) // 2
            todo += [(p, q, r, s) for p, q in ((i, i_mid), (i_mid, i_end)) for r, s in ((j, j_mid), (j_mid, j_end))]
            continue
        near = _near(va, vb, min_cosine)
        alone = same and i == j
        if alone:
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        near = near[np.ix_(rows, columns)]
        ids_a, ids_b = a["id"][i + rows], b["id"][j + columns]
        low_a, low_b = _lowest(near, ids_a, ids_b)
        yield ids_a, low_a, near.astype(np.float64) @ b["copies"][j + columns]
        if not alone:
            yield ids_b, low_b, near.T.astype(np.float64) @ a["copies"][i + rows]


def _block_pairs(sorted_rows: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``left <= right`` of blocks whose bounding boxes lie within epsilon."""
    dims = range(GRID_DIMENSIONS)
    boxes = keep(sorted_rows.groupBy("block").agg(
        F.array(*[F.min(F.col("lead")[d]) for d in dims]).alias("low"),
        F.array(*[F.max(F.col("lead")[d]) for d in dims]).alias("high")), "boxes")
    cell = lambda x: F.floor(x / F.lit(epsilon))
    # Blocks within epsilon on the first dimension share one of its cells or lie in neighbouring ones.
    left = boxes.select(F.col("block").alias("left"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                        F.explode(F.sequence(cell(F.col("low")[0]), cell(F.col("high")[0]))).alias("cell"))
    right = boxes.select(F.col("block").alias("right"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                         F.explode(F.sequence(cell(F.col("low")[0]) - 1, cell(F.col("high")[0]) + 1)).alias("cell"))
    gap = lambda d: F.greatest(F.lit(0.0), F.col("low_a")[d] - F.col("high_b")[d], F.col("low_b")[d] - F.col("high_a")[d])
    distance = F.sqrt(sum((gap(d) * gap(d) for d in dims), F.lit(0.0)))
    return left.join(right, "cell").where((F.col("left") <= F.col("right")) & (distance <= epsilon)) \
        .select("left", "right").distinct()


def _links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Links among different vectors of one length: ``src``, the lowest id ``dst`` that it reaches, copies linked."""
    total, epsilon = classes.count(), float(np.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9)
    turn = principal_dimensions(classes, total)

    @F.arrow_udf("array<double>")
    def leading(vectors: pa.Array) -> pa.Array:
        lead = np.zeros((len(vectors), GRID_DIMENSIONS))
        turned = _matrix(vectors) @ turn[:, :GRID_DIMENSIONS]
        lead[:, :turned.shape[1]] = turned
        return pa.array(list(lead), pa.list_(pa.float64()))

    cells = F.transform("lead", lambda x: F.floor(x / F.lit(epsilon)))
    ordered = global_sort_with_position(classes.withColumn("lead", leading("vector")).withColumn("cells", cells),
                                        [F.col("cells"), F.col("lead"), F.col("class_id")])
    blocks = ordered.withColumn("block", F.floor(F.col("pos") / BLOCK_ROWS))
    pairs = keep(_block_pairs(blocks, epsilon), "block-pairs")
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos").combine_chunks()
        numbers = table.column("block").to_numpy()
        whole = {"id": table.column("class_id").to_numpy(), "copies": table.column("copies").to_numpy(),
                 "vector": _matrix(table.column("vector").chunk(0)) @ turn}
        border = int(np.searchsorted(numbers, numbers[-1]))
        first, second = ({k: v[part] for k, v in whole.items()} for part in (slice(border), slice(border, None)))
        found = list(join_intervals(first, second, min_cosine) if border else join_intervals(second, None, min_cosine))
        src, dst, links = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64()),
                         "links": pa.array(np.asarray(links, dtype=np.int64))})

    return keep(blocks.select("block", "pos", "class_id", "copies", "vector").join(small(sides), "block")
                .groupBy("left", "right").applyInArrow(join, "src bigint, dst bigint, links bigint"), "links")


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    min_cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with at least ``min_cosine``; ``component_id`` is
    the smallest key reachable over such links, the vector's own included; ``kept`` marks
    the one vector of each component that carries its id.  Equal vectors are compared
    once and count as copies.  Rows link with nothing if the key is null, or if the vector
    is null, zero, or holds null or non-finite numbers.  Vectors of different lengths do
    not link; each length is joined on its own, so a table should have few of them.
    """
    rows = rows.select(F.col(key).alias("_key"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = rows.where(F.col("_key").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = keep(valid.groupBy("vector").agg(F.min("_key").alias("class_id"), F.count(F.lit(1)).alias("copies")), "classes")
    lengths = sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect())
    if not lengths:
        return rows.select(F.col("_key").alias(key), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("_key").alias("component_id"), F.col("_key").isNotNull().alias("kept"))
    found = reduce(DataFrame.unionByName, [_links(classes.where(F.size("vector") == n), min_cosine) for n in lengths])
    groups = connected_components(found.select("src", "dst"))
    linked = found.groupBy(F.col("src").alias("class_id")).agg(F.sum("links").alias("links")) \
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    named = classes.join(linked, "class_id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "_key")
    return rows.withColumn("_own", F.when(F.col("_key").isNotNull(), F.col("vector"))) \
        .join(named.withColumnRenamed("vector", "_own"), "_own", "left").select(
            F.col("_key").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
            component.alias("component_id"), F.coalesce(component == F.col("_key"), F.lit(False)).alias("kept"))
