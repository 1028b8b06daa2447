"""Time and count windows.

Tumbling and sliding windows group on ``(keys, window)``, so the aggregation's
partial (map-side) step shrinks a hot key before the shuffle.  Session and count
windows need each key's order; they are built from the two-level scans in
``operators.scan`` so a key with a large share of rows is still split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import Running, previous_value, running_aggregate



def event_time_ms(col: str | Column) -> Column:
    """Epoch milliseconds (as sent by the feeds) to a UTC timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def tumbling(df: DataFrame, ts: Column, size: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Keyed aggregate over non-overlapping, epoch-aligned windows ``[start, start + size)``."""
    return (df.groupBy(*keys, F.window(ts, size).alias("w")).agg(*aggs)
            .withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
            .drop("w"))


def sliding(df: DataFrame, ts: Column, size: str, slide: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Keyed aggregate over overlapping windows; a row lands in ``size / slide`` windows."""
    return (df.groupBy(*keys, F.window(ts, size, slide).alias("w")).agg(*aggs)
            .withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
            .drop("w"))


def session_starts(df: DataFrame, keys: list[str], ts_ms: str, gap_ms: int, order: list[Column],
                   bucket_ms: int = 60_000, out: str = "session_start_ms",
                   split: bool = True) -> DataFrame:
    """Tag each row with the start (epoch ms) of its gap-separated session.

    A row opens a session when the key's previous row (in ``order``) is more than
    ``gap_ms`` earlier, or when it has none; rows exactly ``gap_ms`` apart stay in one
    session.  Both steps (previous row, running latest start) are two-level scans over
    the same (key, time bucket) groups, so a key with a large share of rows is spread
    over tasks whatever the gap, and the second step reuses the first one's placement.
    With ``split=False`` (no key is large) both steps scan each key in one task.
    """
    d = df.withColumn("_sb", F.floor(F.col(ts_ms) / F.lit(bucket_ms)))
    buckets = ["_sb"] if split else []
    p = previous_value(d, keys, order, buckets, F.col(ts_ms), "_prev_ms")
    flagged = p.withColumn("_start", F.col("_prev_ms").isNull() | ((F.col(ts_ms) - F.col("_prev_ms")) > F.lit(gap_ms)))
    # Tied rows see each other, so a session opened by one of them covers all of them.
    r = running_aggregate(flagged, keys, order, buckets, {out: Running("max", F.when(F.col("_start"), F.col(ts_ms)))},
                          peers=True)
    return r.drop("_start", "_prev_ms", "_sb")


def count_window_numbers(df: DataFrame, keys: list[str], order: list[Column], n: int,
                         bucket: Column | None, out: str = "window_no") -> DataFrame:
    """Number each key's rows from 0 in ``order`` and put row k in count window ``k div n``
    (``bucket=None``: no key is large enough to split)."""
    numbered = running_aggregate(df, keys, order, [bucket] if bucket is not None else [],
                                 {"_rn": Running("count", F.lit(1))})
    return numbered.withColumn(out, F.floor((F.col("_rn") - 1) / F.lit(n)).cast("bigint")).drop("_rn")


def sorted_values(value: Column, order: list[Column]) -> Column:
    """An aggregate giving ``value`` of a group's rows as an array sorted by ``order``.

    The group (one key and window) is bounded by the window; nulls are kept out.
    """
    s = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v"))
    arr = F.array_sort(F.collect_list(F.when(value.isNotNull(), s)))
    return F.transform(arr, lambda x: x["v"])
