"""Clusters of vectors around integer centroids, with distances bounded by n-simplex projection.

A few pivot vectors span a simplex.  Together with its distances to the pivots, any vector is
the apex of a simplex on that base, and the apex has as many coordinates as there are pivots.
The distance between two apexes is at most the distance of their vectors; with one apex
mirrored at the base it is at least that.  Apexes are computed once.  Each round then compares
them with the centroids' apexes, and only centroids whose lower bound reaches the smallest
upper bound are compared with the vector itself, in whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep

PIVOTS = 12
# Vectors that the pivots are chosen from, at most (about).
PIVOT_SAMPLE = 2000
# Scaled components are held within this, so that products and squared distances fit 64 bits.
LARGEST = 1 << 22


def whole_numbers(vector: str, scale: int):
    """Components times ``scale``, rounded down; magnitudes above ``LARGEST`` count as that."""
    limited = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))
    return F.transform(vector, lambda x: F.floor(limited(x)).cast("int"))


def finite(vector: str):
    """True for vectors without null, infinite or undefined components; false for null vectors."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


class SimplexProjection:
    """Apex coordinates of vectors over a simplex of pivots."""

    def __init__(self, pivots: np.ndarray):
        # Orthogonal directions of the simplex, from the first pivot on; pivots that add none are left out.
        self.origin = pivots[0]
        edges, kept = [], []
        for p in pivots[1:] - pivots[0]:
            rest = p - sum(((p @ e) * e for e in edges), np.zeros(len(p)))
            if np.linalg.norm(rest) > 1e-6 * max(1.0, np.linalg.norm(p)):
                edges.append(rest / np.linalg.norm(rest))
                kept.append(p)
        self.pivots = np.array([self.origin, *(self.origin + p for p in kept)])
        self.base = np.array([[p @ e for e in edges] for p in kept]).reshape(len(kept), len(kept))
        self.lengths = (self.base ** 2).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of coordinates per vector, found from its distances to the pivots alone."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        if not len(self.base):
            return np.sqrt(squared)
        # |x|^2 - |x - b|^2 + |b|^2 = 2 x.b for each corner b of the base.
        inside = np.linalg.solve(2 * self.base, (squared[:, :1] - squared[:, 1:] + self.lengths).T).T
        height = np.sqrt(np.maximum(0, squared[:, 0] - (inside ** 2).sum(axis=1)))
        return np.column_stack([inside, height])


def bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible squared distance of each vector of ``a`` from each of ``b``, by their apexes."""
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    low, high = a[:, None, -1] - b[None, :, -1], a[:, None, -1] + b[None, :, -1]
    return flat + low ** 2, flat + high ** 2


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the first), its squared distance, and distances computed."""
    low, high = bounds(apexes, centroid_apexes)
    squared = lambda apart: np.einsum("ij,ij->i", apart, apart)
    # The centroid that may be nearest is compared first; others have to reach its distance or the smallest upper bound.
    cluster = low.argmin(axis=1).astype(np.int32)
    best = squared(vectors - centroids[cluster])
    # The slack covers rounding; it lets a few more centroids through.
    slack = 1e-6 * (1 + (apexes ** 2).sum(axis=1) + (centroid_apexes ** 2).sum(axis=1).max())
    open_ = low <= (np.minimum(best, high.min(axis=1)) + slack)[:, None]
    open_[np.arange(len(vectors)), cluster] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(open_[:, c])
        distance = squared(vectors[rows] - centroids[c])
        closer = (distance < best[rows]) | (distance == best[rows]) & (c < cluster[rows])
        best[rows[closer]], cluster[rows[closer]] = distance[closer], c
    return cluster, best, len(vectors) + int(open_.sum())


def _far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of a sample that lie far from each other, taken one after another."""
    chosen, away = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 16,
                    rounds: int = 3, scale: int = 64, dimensions: int = 64, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to the nearest of ``clusters`` centroids, which move for some rounds.

    Components become whole numbers by ``scale``, so sums, distances and ties are exact and
    do not depend on how the rows are spread.  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:key``.  Each round moves a centroid to the mean of its vectors,
    rounded down; one without vectors stays.

    Returns ``key``, ``cluster`` and ``distance`` (squared) of each vector, and the centroids.
    Vectors that are null, have another number of dimensions or hold null or non-finite
    components are left out; repeated rows count each time; rows with a null key come last when the first
    centroids are chosen.  Fewer vectors than clusters give fewer clusters, none gives none.
    """
    spark = rows.sparkSession
    valid = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")) \
        .where(finite("vector") & (F.size("vector") == dimensions)) \
        .select("key", whole_numbers("vector", scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).asc_nulls_last()
    first = valid.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return valid.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    chance = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = valid.where(chance < PIVOT_SAMPLE / valid.count()).orderBy("vector").select("vector").collect()
    sample = np.array([r["vector"] for r in sample or first], dtype=np.float64)
    simplex = SimplexProjection(_far_apart(sample, PIVOTS))

    @F.arrow_udf("array<double>")
    def apex(vectors: pa.Array) -> pa.Array:
        return pa.array(list(simplex.apexes(matrix(vectors))), pa.list_(pa.float64()))

    placed = keep(valid.withColumn("apex", apex("vector")), "apexes")

    def sums_of(centroids: np.ndarray):
        apexes = simplex.apexes(centroids.astype(np.float64))

        def add_up(batches):
            totals, counts = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                vectors = matrix(batch.column(0), np.int64)
                cluster, _, _ = nearest(vectors, matrix(batch.column(1)), centroids, apexes)
                counts += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    totals[c] += vectors[cluster == c].sum(axis=0)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array([[int(x) for x in t] for t in totals[used]],
                                                                                   pa.list_(pa.int64()))],
                names=["cluster", "n", "sums"])

        return add_up

    for _ in range(rounds):
        # Each task sends one row per cluster; Spark adds them up.
        parts = placed.select("vector", "apex").mapInArrow(sums_of(centroids), "cluster int, n bigint, sums array<bigint>")
        moved = parts.select("cluster", "n", F.posexplode("sums").alias("i", "s")).groupBy("cluster", "i") \
            .agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for r in moved:
            centroids[r["cluster"], r["i"]] = int(r["s"]) // r["n"]
    last = simplex.apexes(centroids.astype(np.float64))

    @F.arrow_udf("struct<cluster int, distance bigint>")
    def assign(vectors: pa.Array, apexes: pa.Array) -> pa.Array:
        cluster, distance, _ = nearest(matrix(vectors, np.int64), matrix(apexes), centroids, last)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], names=["cluster", "distance"])

    found = keep(placed.select(F.col("key").alias(key), assign("vector", "apex").alias("a")).select(key, "a.*"), "clusters")
    return found, centroids.tolist()


def cluster_sizes(found: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """One row per cluster that holds vectors: ``cluster``, ``cluster_inertia``, ``inertia`` of all, ``centroid_sha256``.

    Inertia is the sum of squared distances; one beyond 64 bits counts as the largest number.
    The checksum covers the centroid's components as decimal numbers joined by commas.
    """
    sums = {r["cluster"]: int(r["s"]) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    most = (1 << 63) - 1
    total = min(most, sum(sums.values()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.sparkSession.createDataFrame([(c, min(most, s), total, digests[c]) for c, s in sums.items()],
                                              "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
