"""Data placement: which partition each row sits in.  These never change which rows exist.

Each function returns the repartitioned frame with a ``part`` column read back with
``spark_partition_id()``, so the placement can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_part(df: DataFrame, name: str = "part") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Equal keys share a partition (hash placement; null keys share one partition)."""
    return _with_part(df.repartition(n, *keys))


def partition_shuffle(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Random, even spread that repeats exactly on a task retry.

    The target is a seeded hash of the row's position in its input partition, so it
    does not depend on the row's values: many copies of one key are spread like any
    other rows, and a re-run over the same input partitioning places rows alike.
    """
    pos = F.monotonically_increasing_id()
    target = F.pmod(F.xxhash64(pos, F.lit(seed)), F.lit(n)).cast("int")
    return _with_part(df.repartitionById(n, target))


def partition_rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin: every input partition deals its rows in turn over all ``n`` outputs."""
    return _with_part(df.repartition(n))


def partition_rescale(df: DataFrame, m: int, n: int) -> DataFrame:
    """Round-robin within groups between ``m`` input and ``n`` output partitions.

    Up (``n = k * m``): input partition ``i`` deals its rows over outputs
    ``i*k .. i*k + k - 1`` only.  Down (``m = k * n``): inputs ``i*k .. i*k + k - 1``
    merge into output ``i``.  ``coalesce`` would avoid the exchange but groups
    partitions by locality, not by index, so the target is given explicitly.
    Adds ``src_part`` (input partition) and ``part``.
    """
    src = _with_part(df.repartition(m), "src_part")
    if n >= m:
        if n % m:
            raise ValueError("n must be a multiple of m when scaling up")
        k = n // m
        pos = F.monotonically_increasing_id() - (F.col("src_part").cast("bigint") * F.lit(1 << 33))
        target = (F.col("src_part") * F.lit(k) + F.pmod(pos, F.lit(k))).cast("int")
        return _with_part(src.repartitionById(n, target))
    if m % n:
        raise ValueError("m must be a multiple of n when scaling down")
    k = m // n
    return _with_part(src.repartitionById(n, (F.col("src_part") / F.lit(k)).cast("int")))


def partition_custom(df: DataFrame, n: int, target: Column) -> DataFrame:
    """A user rule picks each row's exact partition (``target`` must lie in ``0..n-1``)."""
    return _with_part(df.repartitionById(n, target.cast("int")))


def java_mod_partition(value: Column, n: int) -> Column:
    """``value % n`` with the remainder taking the dividend's sign, wrapped into ``0..n-1``."""
    r = value % F.lit(n)
    return F.when(r < 0, r + F.lit(n)).otherwise(r)


def range_partition_index(value: Column, upper_bounds: list[int]) -> Column:
    """Index of the first inclusive upper bound that ``value`` does not exceed."""
    expr = None
    for i, ub in enumerate(upper_bounds):
        expr = F.when(value <= ub, F.lit(i)) if expr is None else expr.when(value <= ub, F.lit(i))
    return expr.otherwise(F.lit(len(upper_bounds) - 1))
