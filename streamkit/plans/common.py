"""Shared pieces of the jobs: table names, event-time columns, copy rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import dedup_by_key
from ..sources.tables import load

ORDER_COLUMNS = ["order_id", "user_id", "amount", "event_ms", "source", "ingest_ts", "remark"]
ORDER_EVENT_KEY = ["order_id", "event_ms"]
FEEDS = ("order-src", "log-src")


def orders(spark, base: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base, "order_events", columns)


def distinct_order_events(df: DataFrame) -> DataFrame:
    """Order events with redelivered copies removed: one row per (order_id, event_ms),
    the earliest-arriving copy."""
    return dedup_by_key(df, ORDER_EVENT_KEY, prefer=["ingest_ts"] if "ingest_ts" in df.columns else None)


def distinct_payments(df: DataFrame) -> DataFrame:
    return dedup_by_key(df, ["payment_id"])


def event_ts(col: str = "event_ms"):
    return F.timestamp_millis(F.col(col))
