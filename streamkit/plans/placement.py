"""Placement jobs over the order feed: by user, random, round-robin and grouped round-robin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import partitioning as P
from .common import ORDER_COLUMNS, orders


def partition_by_user(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """All rows of one user in one partition (``part``)."""
    return P.partition_by_key(orders(spark, base, ORDER_COLUMNS), n, "user_id")


def partition_shuffle(spark: SparkSession, base: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Rows spread randomly and evenly over ``n`` partitions, repeatably."""
    return P.partition_shuffle(orders(spark, base, ORDER_COLUMNS), n, seed)


def partition_rebalance(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Rows dealt round-robin from every input partition over ``n`` outputs."""
    return P.partition_rebalance(orders(spark, base, ORDER_COLUMNS), n)


def partition_rescale(spark: SparkSession, base: str, m: int = 2, n: int = 4) -> DataFrame:
    """Round-robin within groups from ``m`` input to ``n`` output partitions."""
    return P.partition_rescale(orders(spark, base, ORDER_COLUMNS), m, n)
