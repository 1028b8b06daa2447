"""Reproducible shuffle into shards by a permutation of row numbers.

A Feistel network is a one-to-one map on numbers below a power of four.  Cycle walking
(applying it again while the result is too large) makes it a permutation of exactly the
row numbers.  Row ``n`` then lands in shard ``position % shards`` at slot
``position // shards``: anyone who knows the row count can compute where a row went, or
which row fills a slot, without a table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sort import global_sort_with_position

ROUNDS = 4


def _scramble(half: np.ndarray, round_no: int, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each value, different for every round and seed."""
    x = half + np.uint64((seed * 0x9E3779B97F4A7C15 + (round_no + 1) * 0xD1B54A32D192ED03) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Permutation:
    """A fixed shuffle of the numbers ``0 .. size - 1``, computable in both directions."""

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = size, seed
        self.half_bits = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half_bits)) - 1)

    def _once(self, x: np.ndarray, inverse: bool) -> np.ndarray:
        left, right = x >> self.half_bits, x & self.mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_scramble(left, r, self.seed) & self.mask), left
            else:
                left, right = right, left ^ (_scramble(right, r, self.seed) & self.mask)
        return (left << self.half_bits) | right

    def _walk(self, numbers, inverse: bool) -> np.ndarray:
        x = self._once(np.asarray(numbers, dtype=np.uint64), inverse)
        while (outside := np.flatnonzero(x >= self.size)).size:
            x[outside] = self._once(x[outside], inverse)
        return x.astype(np.int64)

    def position(self, rows) -> np.ndarray:
        """Shuffled position of each row number."""
        return self._walk(rows, inverse=False)

    def row(self, positions) -> np.ndarray:
        """Row number at each shuffled position."""
        return self._walk(positions, inverse=True)


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered from 0 in the order of the columns ``order`` (nulls first), which
    should identify a row; rows equal in all of them may swap places.  Shard sizes differ
    by at most one, and slots of a shard run from 0 without gaps.  Pass only the columns
    needed: all of them are sorted.
    """
    numbered = global_sort_with_position(rows, [F.col(c) for c in order], "row_number")
    shuffle = Permutation(rows.count(), seed)

    @F.arrow_udf("bigint")
    def position(numbers: pa.Array) -> pa.Array:
        return pa.array(shuffle.position(numbers.to_numpy(zero_copy_only=False)))

    return (numbered.withColumn("_position", position("row_number"))
            .withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("bigint")).drop("_position"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write placed rows as one folder per shard, each sorted by slot over its files."""
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
