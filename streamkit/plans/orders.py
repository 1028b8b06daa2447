"""Jobs over the order feed: keyed totals, running spend, windows, sessions, alerts.

Each public function takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns the job's result as a DataFrame (lazy unless it writes a sink).
The ``*_SQL`` constants state the same results in plain SQL over the tables; the
tests compare both.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rows import tag_rows, union_all
from ..operators.scan import SPLIT_ABOVE_ROWS, Running, running_aggregate, split_needed
from ..operators.sort import global_sort_with_position
from ..operators.udfs import Accumulator, aggregate_with
from ..operators.windows import count_window_numbers, session_starts, sorted_values, tumbling
from .common import FEEDS, ORDER_COLUMNS, distinct_order_events, event_ts, orders

MINUTE_MS = 60_000
# Time bucket of the split running scans: one minute of one key's rows per group keeps
# a key holding a third of a 100 TB table near 1.5 GB per group, with one carry row
# per minute of activity.
SCAN_BUCKET_MS = MINUTE_MS


# ---------------------------------------------------------------- keyed totals

def user_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """One total of order amounts per user (every landed row counts; null users left out)."""
    o = orders(spark, base, ["user_id", "amount"]).where(F.col("user_id").isNotNull())
    return o.groupBy("user_id").agg(F.sum("amount").alias("total_amount"),
                                    F.count(F.lit(1)).alias("event_count"))


USER_ORDER_TOTALS_SQL = """
SELECT user_id, sum(amount) AS total_amount, count(*) AS event_count
FROM order_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def global_totals(spark: SparkSession, base: str) -> DataFrame:
    """Aggregates with no key over all landed order events."""
    o = orders(spark, base, ["amount", "event_ms"])
    return o.agg(F.count(F.lit(1)).alias("row_count"), F.count("amount").alias("amount_count"),
                 F.sum("amount").alias("total_amount"), F.min("event_ms").alias("min_event_ms"),
                 F.max("event_ms").alias("max_event_ms"))


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS row_count, count(amount) AS amount_count, sum(amount) AS total_amount,
       min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms
FROM order_events
"""


def running_spend(spark: SparkSession, base: str, bucket_ms: int = SCAN_BUCKET_MS,
                  split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Running total of amounts per user, one row per landed event, in event-time order.

    When a user has more rows than one task should scan, the scan is split by minute
    so that user is spread over tasks.
    """
    o = orders(spark, base, ["user_id", "order_id", "event_ms", "amount"]).where(F.col("user_id").isNotNull())
    split = split_needed(o, ["user_id"], split_above)
    r = running_aggregate(o, ["user_id"], [F.col("event_ms"), F.col("order_id")],
                          [F.floor(F.col("event_ms") / F.lit(bucket_ms))] if split else [],
                          {"running_total": Running("sum", F.col("amount"))})
    return r.select("user_id", "order_id", "event_ms", "amount",
                    F.coalesce(F.col("running_total"), F.lit(0.0)).alias("running_total"))


RUNNING_SPEND_SQL = """
SELECT user_id, order_id, event_ms, amount,
       coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY event_ms, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_total
FROM order_events WHERE user_id IS NOT NULL
"""


def global_sort(spark: SparkSession, base: str) -> DataFrame:
    """All order events in (event_ms, order_id) order, numbered 0..N-1."""
    o = orders(spark, base, ORDER_COLUMNS)
    s = global_sort_with_position(o, [F.col("event_ms"), F.col("order_id")])
    return s.select("pos", *ORDER_COLUMNS)


GLOBAL_SORT_SQL = """
SELECT row_number() OVER (ORDER BY event_ms, order_id) - 1 AS pos,
       order_id, user_id, amount, event_ms, source, ingest_ts, remark
FROM order_events
"""


# ---------------------------------------------------------------- user accumulator

class CountSumMean(Accumulator):
    """Count and sum of non-null amounts; mean = sum / count (null when count is 0)."""

    state_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())])
    result_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()),
                                  T.StructField("mean", T.DoubleType())])

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        g = rows.groupby(keys, sort=False, dropna=False)["amount"]
        return pd.DataFrame({"n": g.count(), "total": g.sum(min_count=0)}).reset_index()

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        return states.groupby(keys, sort=False, dropna=False)[["n", "total"]].sum().reset_index()

    def result(self, states: pd.DataFrame) -> pd.DataFrame:
        mean = states["total"] / states["n"].where(states["n"] > 0)
        return states.assign(mean=mean.astype("float64"))


def accumulator_avg(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum and mean of amounts per user, built from mergeable partial accumulators."""
    o = orders(spark, base, ["user_id", "amount"]).where(F.col("user_id").isNotNull())
    return aggregate_with(o, ["user_id"], CountSumMean(), [T.StructField("user_id", T.StringType())])


ACCUMULATOR_AVG_SQL = """
SELECT user_id, count(amount) AS n, coalesce(sum(amount), 0) AS total,
       CASE WHEN count(amount) > 0 THEN sum(amount) / count(amount) END AS mean
FROM order_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


class WindowStats(Accumulator):
    """(count, sum, min, max) of non-null amounts."""

    state_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()),
                                 T.StructField("min_amount", T.DoubleType()),
                                 T.StructField("max_amount", T.DoubleType())])
    result_schema = state_schema

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        g = rows.groupby(keys, sort=False, dropna=False)["amount"]
        return pd.DataFrame({"n": g.count(), "total": g.sum(min_count=0), "min_amount": g.min(),
                             "max_amount": g.max()}).reset_index()

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        g = states.groupby(keys, sort=False, dropna=False)
        return pd.DataFrame({"n": g["n"].sum(), "total": g["total"].sum(), "min_amount": g["min_amount"].min(),
                             "max_amount": g["max_amount"].max()}).reset_index()

    def result(self, states: pd.DataFrame) -> pd.DataFrame:
        return states


def udaf_window_accumulator(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """The user accumulator per user per 10-second window (null users left out)."""
    o = orders(spark, base, ["user_id", "amount", "event_ms"]).where(F.col("user_id").isNotNull())
    o = o.withColumn("window_start", F.timestamp_millis(F.floor(F.col("event_ms") / size_ms) * size_ms))
    return aggregate_with(o.select("user_id", "window_start", "amount"), ["user_id", "window_start"],
                          WindowStats(), [T.StructField("user_id", T.StringType()),
                                          T.StructField("window_start", T.TimestampType())])


UDAF_WINDOW_ACCUMULATOR_SQL = """
SELECT user_id, epoch_ms((event_ms // 10000) * 10000) AT TIME ZONE 'UTC' AS window_start,
       count(amount) AS n, coalesce(sum(amount), 0) AS total, min(amount) AS min_amount, max(amount) AS max_amount
FROM order_events WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- de-duplication

def dedup_order_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per (order_id, event_ms): the earliest-arriving copy."""
    return distinct_order_events(orders(spark, base, ORDER_COLUMNS))


DEDUP_ORDER_EVENTS_SQL = """
SELECT order_id, user_id, amount, event_ms, source, ingest_ts, remark FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_ms ORDER BY ingest_ts) AS rn FROM order_events)
WHERE rn = 1
"""


# ---------------------------------------------------------------- traffic job

def traffic_windows(feeds: list[DataFrame], size: str = "10 seconds", limit: float = 1000.0) -> DataFrame:
    """Union the feeds, total amount per user per tumbling window, tag ALERT above ``limit``."""
    u = union_all(*feeds).where(F.col("user_id").isNotNull())
    w = tumbling(u, event_ts(), size, ["user_id"],
                 [F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("event_count")])
    w = w.select("user_id", "window_start", "window_end", "total_amount", "event_count")
    return tag_rows(w, "tag", [(F.col("total_amount") > F.lit(limit), "ALERT")], "NORMAL")


def order_feeds(spark: SparkSession, base: str) -> list[DataFrame]:
    """The two landed order feeds (rows tagged with their feed name)."""
    o = orders(spark, base, ["user_id", "amount", "event_ms", "source"])
    return [o.where(F.col("source") == f).drop("source") for f in FEEDS]


def traffic_alerts(spark: SparkSession, base: str, limit: float = 1000.0) -> DataFrame:
    """Per-user 10-second window totals of both feeds, tagged ALERT or NORMAL."""
    return traffic_windows(order_feeds(spark, base), "10 seconds", limit)


def write_traffic_alerts(spark: SparkSession, base: str, out: str, limit: float = 1000.0) -> None:
    """Run the traffic job and write ALERT rows to ``out/tag=ALERT`` and NORMAL to ``out/tag=NORMAL``."""
    from ..sinks.files import write_routes

    write_routes(traffic_alerts(spark, base, limit), "tag", {"ALERT": out, "NORMAL": out})


TRAFFIC_ALERTS_SQL = """
SELECT user_id, epoch_ms((event_ms // 10000) * 10000) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms((event_ms // 10000) * 10000 + 10000) AT TIME ZONE 'UTC' AS window_end,
       sum(amount) AS total_amount, count(*) AS event_count,
       CASE WHEN sum(amount) > 1000 THEN 'ALERT' ELSE 'NORMAL' END AS tag
FROM order_events WHERE user_id IS NOT NULL AND source IN ('order-src', 'log-src') GROUP BY 1, 2, 3
"""


def topic_sink_encode(spark: SparkSession, base: str, topic: str = "alerts") -> DataFrame:
    """ALERT rows of the traffic job as keyed JSON messages for a broker topic."""
    from ..sinks.topic import encode_messages

    alerts = traffic_alerts(spark, base).where(F.col("tag") == "ALERT")
    return encode_messages(alerts, topic, F.col("user_id"), {
        "user_id": F.col("user_id"), "window_start": F.unix_millis(F.col("window_start")),
        "total_amount": F.col("total_amount"), "event_count": F.col("event_count")})


# ---------------------------------------------------------------- windows

def arrival_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Rows received per feed per minute of arrival time (ingest_ts)."""
    o = orders(spark, base, ["source", "ingest_ts"])
    w = tumbling(o, F.col("ingest_ts"), "1 minute", ["source"], [F.count(F.lit(1)).alias("row_count")])
    return w.select("source", "window_start", "window_end", "row_count")


ARRIVAL_TIME_WINDOWS_SQL = """
SELECT source, time_bucket(INTERVAL 1 MINUTE, ingest_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS row_count
FROM order_events GROUP BY 1, 2, 3
"""


HOP_TOTALS_QUERY = """
SELECT source, window.start AS window_start, window.end AS window_end,
       count(*) AS row_count, sum(amount) AS total_amount
FROM {orders}
GROUP BY source, window(timestamp_millis(event_ms), '1 hour', '15 minutes')
"""


def sql_hop_totals(spark: SparkSession, base: str) -> DataFrame:
    """A SQL step over the order rows: hopping-window (1 h every 15 min) totals per feed."""
    o = orders(spark, base, ["source", "amount", "event_ms"])
    return spark.sql(HOP_TOTALS_QUERY, orders=o)


SQL_HOP_TOTALS_SQL = """
WITH starts AS (
  SELECT source, amount, (event_ms // 900000) * 900000 - k * 900000 AS ws
  FROM order_events, range(0, 4) t(k))
SELECT source, epoch_ms(ws) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms(ws + 3600000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS row_count, sum(amount) AS total_amount
FROM starts GROUP BY 1, 2, 3
"""


def window_amount_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per user and minute window: the ordered non-null amounts and their spread."""
    o = distinct_order_events(orders(spark, base, ["order_id", "user_id", "amount", "event_ms", "ingest_ts"]))
    o = o.where(F.col("user_id").isNotNull())
    g = tumbling(o, event_ts(), "1 minute", ["user_id"], [
        sorted_values(F.col("amount"), [F.col("event_ms"), F.col("order_id")]).alias("amounts"),
        (F.max("amount") - F.min("amount")).alias("spread")])
    return g.select("user_id", "window_start", "amounts", "spread")


WINDOW_AMOUNT_LISTS_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, event_ms) * FROM order_events ORDER BY order_id, event_ms, ingest_ts)
SELECT user_id, epoch_ms((event_ms // 60000) * 60000) AT TIME ZONE 'UTC' AS window_start,
       coalesce(list(amount ORDER BY event_ms, order_id) FILTER (WHERE amount IS NOT NULL), []::DOUBLE[]) AS amounts,
       max(amount) - min(amount) AS spread
FROM d WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def count_windows(spark: SparkSession, base: str, n: int = 5, bucket_ms: int = SCAN_BUCKET_MS,
                  split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Every ``n`` consecutive events of a user (by event_ms, order_id) form one window; full ones only."""
    o = distinct_order_events(orders(spark, base, ["order_id", "user_id", "amount", "event_ms", "ingest_ts"]))
    o = o.where(F.col("user_id").isNotNull())
    split = split_needed(orders(spark, base, ["user_id"]).where(F.col("user_id").isNotNull()), ["user_id"],
                         split_above)
    numbered = count_window_numbers(o, ["user_id"], [F.col("event_ms"), F.col("order_id")], n,
                                    F.floor(F.col("event_ms") / F.lit(bucket_ms)) if split else None)
    g = numbered.groupBy("user_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"), F.sum("amount").alias("total_amount"))
    return g.where(F.col("_n") == n).drop("_n")


COUNT_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, event_ms) * FROM order_events ORDER BY order_id, event_ms, ingest_ts),
n AS (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY event_ms, order_id) - 1) // 5 AS window_no
      FROM d WHERE user_id IS NOT NULL)
SELECT user_id, window_no, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms,
       sum(amount) AS total_amount
FROM n GROUP BY user_id, window_no HAVING count(*) = 5
"""


def sessions(df: DataFrame, gap_ms: int, split: bool = True) -> DataFrame:
    """Gap-separated sessions per user of de-duplicated order events."""
    s = session_starts(df, ["user_id"], "event_ms", gap_ms, [F.col("event_ms"), F.col("order_id")], split=split)
    g = s.groupBy("user_id", "session_start_ms").agg(
        F.max("event_ms").alias("_last"), F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("order_id").alias("order_count"), F.sum("amount").alias("total_amount"))
    return g.select("user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
                    F.timestamp_millis(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
                    "event_count", "order_count", "total_amount")


def user_sessions(spark: SparkSession, base: str, gap_ms: int = 10 * MINUTE_MS,
                  split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Session windows of order activity per user (gap 10 minutes)."""
    o = distinct_order_events(orders(spark, base, ["order_id", "user_id", "amount", "event_ms", "ingest_ts"]))
    # Landed rows bound the de-duplicated ones, so the check reads only the user column.
    split = split_needed(orders(spark, base, ["user_id"]).where(F.col("user_id").isNotNull()), ["user_id"],
                         split_above)
    return sessions(o.where(F.col("user_id").isNotNull()), gap_ms, split)


USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, event_ms) * FROM order_events ORDER BY order_id, event_ms, ingest_ts),
f AS (SELECT *, CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 600000 THEN 1 ELSE 0 END AS st
      FROM d WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, order_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ms, order_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, epoch_ms(min(event_ms)) AT TIME ZONE 'UTC' AS session_start,
       epoch_ms(max(event_ms) + 600000) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS event_count, count(DISTINCT order_id) AS order_count, sum(amount) AS total_amount
FROM s GROUP BY user_id, sid
"""


def spend_state_with_expiry(spark: SparkSession, base: str, ttl_ms: int = 30 * MINUTE_MS,
                            bucket_ms: int = SCAN_BUCKET_MS, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Per-user running spend that starts over after ``ttl_ms`` without events."""
    o = orders(spark, base, ["user_id", "order_id", "event_ms", "amount"]).where(F.col("user_id").isNotNull())
    order = [F.col("event_ms"), F.col("order_id")]
    split = split_needed(o, ["user_id"], split_above)
    s = session_starts(o, ["user_id"], "event_ms", ttl_ms, order, bucket_ms, out="state_start_ms",
                       split=split)
    r = running_aggregate(s, ["user_id", "state_start_ms"], order,
                          [F.floor(F.col("event_ms") / F.lit(bucket_ms))] if split else [],
                          {"state_total": Running("sum", F.col("amount"))})
    return r.select("user_id", "order_id", "event_ms", "amount",
                    F.coalesce(F.col("state_total"), F.lit(0.0)).alias("state_total"), "state_start_ms")


SPEND_STATE_WITH_EXPIRY_SQL = """
WITH f AS (SELECT *, CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000
                          THEN event_ms END AS st
           FROM order_events WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, order_id)),
s AS (SELECT *, max(st) OVER (PARTITION BY user_id ORDER BY event_ms, order_id ROWS UNBOUNDED PRECEDING) AS state_start_ms
      FROM f)
SELECT user_id, order_id, event_ms, amount,
       coalesce(sum(amount) OVER (PARTITION BY user_id, state_start_ms ORDER BY event_ms, order_id
                                  ROWS UNBOUNDED PRECEDING), 0) AS state_total, state_start_ms
FROM s
"""


# ---------------------------------------------------------------- enrichment

def enriched_orders(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.joins import lookup
    from ..sources.tables import load

    o = orders(spark, base, ORDER_COLUMNS)
    profiles = load(spark, base, "account_profiles", ["user_id", "tier", "city", "name"])
    return lookup(o, profiles, "user_id", ["tier", "city", "name"])


def profile_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every order event with the buyer's tier, city and name (nulls when unknown)."""
    return enriched_orders(spark, base).select(*ORDER_COLUMNS, "tier", "city", "name")


PROFILE_LOOKUP_SQL = """
SELECT o.order_id, o.user_id, o.amount, o.event_ms, o.source, o.ingest_ts, o.remark, p.tier, p.city, p.name
FROM order_events o LEFT JOIN account_profiles p ON o.user_id = p.user_id
"""


def vip_spend_alerts(spark: SparkSession, base: str, limit: float = 1000.0) -> DataFrame:
    """10-minute window totals of VIP users' orders, tagged ALERT above ``limit``."""
    e = enriched_orders(spark, base).where(F.col("tier") == "VIP")
    w = tumbling(e, event_ts(), "10 minutes", ["user_id", "city"],
                 [F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("event_count")])
    w = w.select("user_id", "city", "window_start", "total_amount", "event_count")
    return tag_rows(w, "tag", [(F.col("total_amount") > F.lit(limit), "ALERT")], "NORMAL")


VIP_SPEND_ALERTS_SQL = """
SELECT o.user_id, p.city, epoch_ms((o.event_ms // 600000) * 600000) AT TIME ZONE 'UTC' AS window_start,
       sum(o.amount) AS total_amount, count(*) AS event_count,
       CASE WHEN sum(o.amount) > 1000 THEN 'ALERT' ELSE 'NORMAL' END AS tag
FROM order_events o JOIN account_profiles p ON o.user_id = p.user_id
WHERE p.tier = 'VIP' GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- lateness profile

# Lateness bands (arrival minus event time) used to pick watermark delays: label and upper bound in ms.
LATENESS_BANDS = [("early", 0), ("under_1m", 60_000), ("1m_10m", 600_000), ("10m_1h", 3_600_000),
                  ("1h_6h", 21_600_000)]
LATENESS_OVER = "6h_plus"


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Rows per feed by how long after their event time they arrived.

    The lateness of a row is ``ingest_ts - event_ms``.  The profile shows which
    watermark delay keeps which share of rows, per feed: one row per feed and band
    with the row count and the largest lateness seen in it.
    """
    o = orders(spark, base, ["source", "event_ms", "ingest_ts"])
    lateness = F.unix_millis(F.col("ingest_ts")) - F.col("event_ms")
    band = None
    for label, upper in LATENESS_BANDS:
        cond = lateness < F.lit(upper)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(LATENESS_OVER))
    return (o.withColumn("lateness_ms", lateness).withColumn("band", band)
            .groupBy("source", "band").agg(F.count(F.lit(1)).alias("rows"),
                                           F.max("lateness_ms").alias("max_lateness_ms")))


LATE_ARRIVALS_SQL = """
WITH l AS (SELECT source, epoch_us(ingest_ts) // 1000 - event_ms AS lateness_ms FROM order_events)
SELECT source, CASE WHEN lateness_ms < 0 THEN 'early' WHEN lateness_ms < 60000 THEN 'under_1m'
                    WHEN lateness_ms < 600000 THEN '1m_10m' WHEN lateness_ms < 3600000 THEN '10m_1h'
                    WHEN lateness_ms < 21600000 THEN '1h_6h' ELSE '6h_plus' END AS band,
       count(*) AS rows, max(lateness_ms) AS max_lateness_ms
FROM l GROUP BY 1, 2
"""
