"""De-duplication of redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str], prefer: list[str] | None = None) -> DataFrame:
    """One row per key; with ``prefer`` the copy with the smallest ``prefer`` values wins.

    Runs as an aggregate: each task first sorts and reduces its own copies of a key, so a
    key delivered many times costs one row per task in the shuffle.  Remaining ties
    are broken by the whole row, so the result never depends on arrival order.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    order = (prefer or []) + [c for c in others if c not in (prefer or [])]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats (rows equal in every column)."""
    return df.dropDuplicates()


def dedup_stream(df: DataFrame, keys: list[str], event_time: str, delay: str) -> DataFrame:
    """Streaming de-duplication that keeps a key's state only until the watermark passes.

    Any one copy of a key is emitted, once; state older than the watermark is dropped,
    and the checkpoint carries the remaining keys across restarts.
    """
    return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
