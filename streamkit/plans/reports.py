"""Reports that combine tables: sales per city, settlement, user history, risky orders.

The ``*_SQL`` constants state the same results in plain SQL over the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.fold import running_fold
from ..operators.joins import interval_join, lookup
from ..operators.scan import previous_value
from ..operators.windows import tumbling
from ..sources import cdc
from ..sources.tables import load
from .auth import FAILED_LOGIN_STREAK_SQL, failed_login_streak
from .cdc import CDC_DECODE_SQL
from .common import distinct_order_events, distinct_payments, event_ts, orders

# Log positions per group when the history of a much-changed row is split over tasks.
HISTORY_BUCKET = 1_000_000
# Arrival time per group of the running watermark.
ARRIVAL_BUCKET_US = 10_000_000

_EVENTS = """
SELECT DISTINCT ON (order_id, event_ms) order_id, event_ms, user_id, amount, source FROM order_events
ORDER BY order_id, event_ms, ingest_ts
"""


def city_order_report(spark: SparkSession, base: str) -> DataFrame:
    """Order events, orders, buyers and revenue per city for every five minutes.

    Events without a known buyer form a group of their own, with a null city.
    """
    events = distinct_order_events(orders(spark, base, ["order_id", "event_ms", "user_id", "amount", "ingest_ts"]))
    placed = lookup(events, load(spark, base, "account_profiles", ["user_id", "city"]), "user_id", ["city"])
    return tumbling(placed, event_ts(), "5 minutes", ["city"], [
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("user_id").alias("buyer_count"), F.sum("amount").alias("total_amount")]) \
        .select("city", "window_start", "window_end", "event_count", "order_count", "buyer_count", "total_amount")


CITY_ORDER_REPORT_SQL = f"""
SELECT p.city, epoch_ms((event_ms // 300000) * 300000) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms((event_ms // 300000) * 300000 + 300000) AT TIME ZONE 'UTC' AS window_end, count(*) AS event_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT o.user_id) AS buyer_count, sum(amount) AS total_amount
FROM ({_EVENTS}) o LEFT JOIN account_profiles p ON o.user_id = p.user_id GROUP BY 1, 2, 3
"""


def settled_payments(spark: SparkSession, base: str) -> DataFrame:
    """Successful payments, once each, and whether an order event names their order."""
    known = orders(spark, base, ["order_id"]).distinct().withColumnRenamed("order_id", "_known")
    paid = distinct_payments(load(spark, base, "payment_events").where("status = 'SUCCESS'"))
    return paid.join(known, F.col("order_id") == F.col("_known"), "left") \
        .withColumn("matched", F.col("_known").isNotNull()).drop("_known")


def settlement_totals(payments: DataFrame) -> DataFrame:
    """Number and sum of matched and unmatched payments per UTC day and method."""
    sides = []
    for name, side in (("matched", F.col("matched")), ("unmatched", ~F.col("matched"))):
        sides += [F.count_if(side).alias(f"{name}_count"), F.sum(F.when(side, F.col("pay_amount"))).alias(f"{name}_amount")]
    return payments.groupBy(F.to_date(F.timestamp_millis("paid_ms")).alias("paid_day"), "method").agg(*sides)


def daily_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Successful payments per day and method, with those of unknown orders set apart."""
    return settlement_totals(settled_payments(spark, base))


DAILY_SETTLEMENT_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) *, order_id IN (SELECT order_id FROM order_events) AS matched
           FROM payment_events WHERE status = 'SUCCESS')
SELECT CAST(epoch_ms(paid_ms) AS DATE) AS paid_day, method,
       count(*) FILTER (matched) AS matched_count, sum(pay_amount) FILTER (matched) AS matched_amount,
       count(*) FILTER (NOT matched) AS unmatched_count, sum(pay_amount) FILTER (NOT matched) AS unmatched_amount
FROM p GROUP BY 1, 2
"""


def user_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every user row, from the change that opened it to the one that closed it."""
    changes = cdc.row_id(cdc.decode(load(spark, base, "change_log", ["log_pos", "payload"]))).where("id IS NOT NULL")
    # Taken from the newest change back, the previous change is the one that closes a version.
    backwards = -F.col("log_pos")
    closed = previous_value(changes, ["id"], [backwards], [F.floor(backwards / HISTORY_BUCKET)],
                            F.struct("log_pos", "ts_ms"), "closing")
    return closed.where(F.col("op").isin("c", "r", "u")).select(
        "id", F.col("log_pos").alias("from_pos"), F.col("closing.log_pos").alias("to_pos"),
        F.col("ts_ms").alias("from_ms"), F.col("closing.ts_ms").alias("to_ms"), "after.name", "after.email")


USER_CHANGE_HISTORY_SQL = f"""
WITH d AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id FROM ({CDC_DECODE_SQL})),
v AS (SELECT *, lead(log_pos) OVER w AS to_pos, lead(ts_ms) OVER w AS to_ms FROM d WHERE id IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY log_pos))
SELECT id, log_pos AS from_pos, to_pos, ts_ms AS from_ms, to_ms, after.name AS name, after.email AS email
FROM v WHERE op IN ('c', 'r', 'u')
"""


def orders_after_failed_logins(spark: SparkSession, base: str, minutes: int = 30) -> DataFrame:
    """Order events within ``minutes`` after a streak of failed logins of the same user."""
    events = distinct_order_events(orders(spark, base, ["order_id", "event_ms", "user_id", "amount", "ingest_ts"])
                                   .where(F.col("user_id").isNotNull())).drop("ingest_ts")
    streaks = failed_login_streak(spark, base).select("user_id", "last_ts", F.unix_micros("last_ts").alias("_last_us"))
    pairs = interval_join(streaks, events.withColumnRenamed("user_id", "buyer").withColumn("user_id", F.col("buyer"))
                          .withColumn("_event_us", F.col("event_ms") * 1000),
                          ["user_id"], "_last_us", "_event_us", 0, minutes * 60_000_000)
    return pairs.groupBy("order_id", "event_ms").agg(
        F.first("buyer").alias("user_id"), F.first("amount").alias("amount"),
        F.max("last_ts").alias("last_failure_ts"), F.count(F.lit(1)).alias("streak_count"))


ORDERS_AFTER_FAILED_LOGINS_SQL = f"""
WITH s AS ({FAILED_LOGIN_STREAK_SQL}), o AS ({_EVENTS})
SELECT order_id, event_ms, any_value(o.user_id) AS user_id, any_value(amount) AS amount,
       max(last_ts) AS last_failure_ts, count(*) AS streak_count
FROM o JOIN s ON o.user_id = s.user_id
 AND epoch_us(last_ts) BETWEEN event_ms * 1000 - 1800000000 AND event_ms * 1000
GROUP BY 1, 2
"""


def _first_feed(event: dict) -> str:
    return event["source"]


def _next_feed(trail: str, event: dict) -> str:
    return f"{trail}>{event['source']}"


def order_feed_trail(spark: SparkSession, base: str, first: Callable = _first_feed, fold: Callable = _next_feed) -> DataFrame:
    """Running fold over each order's events; by default the feeds that reported it, joined by ``>``."""
    events = distinct_order_events(orders(spark, base, ["order_id", "event_ms", "source", "ingest_ts"])).drop("ingest_ts")
    return running_fold(events, ["order_id"], ["event_ms"], first, fold, "trail", "string")


ORDER_FEED_TRAIL_SQL = f"""
SELECT order_id, event_ms, source, string_agg(source, '>') OVER (PARTITION BY order_id ORDER BY event_ms) AS trail
FROM ({_EVENTS})
"""


def mark_late(rows: DataFrame, delay_ms: int, window_ms: int) -> DataFrame:
    """Add ``late``: the row's ``window_ms``-wide window had closed when the row arrived.

    A row's watermark is the largest event time among rows that arrived before it, less
    ``delay_ms``.  The running maximum is taken within short spans of arrival time; only the
    maximum of each span (one row per ten seconds) is carried on in one place.
    """
    rows = rows.withColumn("_at", F.unix_micros("ingest_ts")).withColumn("_span", F.floor(F.col("_at") / ARRIVAL_BUCKET_US))
    spans = rows.groupBy("_span").agg(F.max("event_ms").alias("_top"))
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("_span", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy("_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    watermark = F.greatest("_seen", "_carried") - delay_ms
    end = F.floor(F.col("event_ms") / window_ms) * window_ms + window_ms
    return (rows.withColumn("_seen", F.max("event_ms").over(within)).join(carried, "_span")
            .withColumn("late", F.coalesce(end <= watermark, F.lit(False)))
            .drop("_at", "_span", "_seen", "_carried"))


def with_window(rows: DataFrame, window_ms: int) -> DataFrame:
    """Add the start and end of the window that ``event_ms`` lies in."""
    start = F.floor(F.col("event_ms") / window_ms) * window_ms
    return rows.withColumns({"window_start": F.timestamp_millis(start), "window_end": F.timestamp_millis(start + window_ms)})


def orders_by_lateness(spark: SparkSession, base: str, delay_ms: int = 500, window_ms: int = 10_000) -> DataFrame:
    """Order rows with their windows, and whether each came too late for its window."""
    return with_window(mark_late(load(spark, base, "order_events"), delay_ms, window_ms), window_ms)


def lateness_totals(rows: DataFrame) -> DataFrame:
    """Totals of rows in time, and the number of late ones, per user and window."""
    return rows.groupBy("user_id", "window_start", "window_end").agg(
        F.sum(F.when(~F.col("late"), F.col("amount"))).alias("total_amount"),
        F.count_if(~F.col("late")).alias("event_count"), F.count_if("late").alias("late_count"))


def late_order_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Ten-second totals per user under a short watermark, with late rows counted beside them."""
    return lateness_totals(orders_by_lateness(spark, base))


LATE_ORDER_SIDE_OUTPUT_SQL = """
WITH m AS (SELECT *, (event_ms // 10000) * 10000 AS s, max(event_ms) OVER (ORDER BY epoch_us(ingest_ts)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500 AS watermark FROM order_events),
l AS (SELECT *, coalesce(s + 10000 <= watermark, false) AS late FROM m)
SELECT user_id, epoch_ms(s) AT TIME ZONE 'UTC' AS window_start, epoch_ms(s + 10000) AT TIME ZONE 'UTC' AS window_end,
       sum(amount) FILTER (NOT late) AS total_amount, count(*) FILTER (NOT late) AS event_count,
       count(*) FILTER (late) AS late_count
FROM l GROUP BY 1, 2, 3
"""
