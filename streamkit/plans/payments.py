"""Order and payment jobs: interval pairs and a keyed function over both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import interval_join
from ..operators.scan import SPLIT_ABOVE_ROWS, Running, running_aggregate, split_needed
from ..sources.tables import load
from .common import distinct_order_events, distinct_payments, orders

FIVE_MINUTES_MS = 300_000
PAIR_COLUMNS = ["order_id", "event_ms", "payment_id", "paid_ms", "amount", "pay_amount", "status"]


def payments(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base, "payment_events", columns)


def payment_pairs(order_events: DataFrame, payment_events: DataFrame, lower_ms: int = -FIVE_MINUTES_MS,
                  upper_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Each order event with the same order's payments made within ``[lower, upper]`` of it."""
    p = payment_events.select("payment_id", F.col("order_id").alias("p_order_id"), "paid_ms", "pay_amount", "status")
    p = p.withColumnRenamed("p_order_id", "order_id")
    j = interval_join(order_events, p, ["order_id"], "event_ms", "paid_ms", lower_ms, upper_ms)
    return j.select(*PAIR_COLUMNS)


def payment_interval_join(spark: SparkSession, base: str, lower_ms: int = -FIVE_MINUTES_MS,
                          upper_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Order events paired with payments of the same order within five minutes either way."""
    o = distinct_order_events(orders(spark, base, ["order_id", "event_ms", "amount", "ingest_ts"]))
    p = distinct_payments(payments(spark, base, ["payment_id", "order_id", "paid_ms", "pay_amount", "status"]))
    return payment_pairs(o.drop("ingest_ts"), p, lower_ms, upper_ms)


PAYMENT_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id, event_ms) order_id, event_ms, amount FROM order_events
           ORDER BY order_id, event_ms, ingest_ts),
p AS (SELECT DISTINCT ON (payment_id) * FROM payment_events)
SELECT o.order_id, o.event_ms, p.payment_id, p.paid_ms, o.amount, p.pay_amount, p.status
FROM o JOIN p ON o.order_id = p.order_id AND p.paid_ms BETWEEN o.event_ms - 300000 AND o.event_ms + 300000
"""


def connect_orders_payments(spark: SparkSession, base: str, bucket_ms: int = 60_000,
                            split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Orders and payments as one sequence per order, remembering the latest of each side.

    Both sides are tagged and unioned into one typed sequence; ``last_amount`` and
    ``last_status`` are running "latest value of that side" folds over the sequence,
    run as a two-level scan so a busy order is spread over tasks.
    """
    o = distinct_order_events(orders(spark, base, ["order_id", "event_ms", "amount", "ingest_ts"]))
    p = distinct_payments(payments(spark, base, ["payment_id", "order_id", "paid_ms", "status"]))
    seq = o.select("order_id", F.lit("order").alias("side"), F.col("order_id").alias("ref_id"),
                   F.col("event_ms").alias("ts_ms"), F.lit(0).alias("_rank"),
                   F.struct(F.col("amount")).alias("_o"), F.lit(None).cast("struct<status:string>").alias("_p")) \
        .unionByName(p.select("order_id", F.lit("payment").alias("side"), F.col("payment_id").alias("ref_id"),
                              F.col("paid_ms").alias("ts_ms"), F.lit(1).alias("_rank"),
                              F.lit(None).cast("struct<amount:double>").alias("_o"),
                              F.struct(F.col("status")).alias("_p")))
    keys = orders(spark, base, ["order_id"]).unionByName(payments(spark, base, ["order_id"]))
    split = split_needed(keys, ["order_id"], split_above)
    r = running_aggregate(seq, ["order_id"], [F.col("ts_ms"), F.col("_rank"), F.col("ref_id")],
                          [F.floor(F.col("ts_ms") / F.lit(bucket_ms))] if split else [],
                          {"_lo": Running("last_non_null", F.col("_o")), "_lp": Running("last_non_null", F.col("_p"))})
    return r.select("order_id", "side", "ref_id", "ts_ms", F.col("_lo.amount").alias("last_amount"),
                    F.col("_lp.status").alias("last_status"))


CONNECT_ORDERS_PAYMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id, event_ms) order_id, event_ms, amount FROM order_events
           ORDER BY order_id, event_ms, ingest_ts),
p AS (SELECT DISTINCT ON (payment_id) * FROM payment_events),
s AS (SELECT order_id, 'order' AS side, order_id AS ref_id, event_ms AS ts_ms, 0 AS rk,
             struct_pack(a := amount) AS so, NULL::STRUCT(s VARCHAR) AS sp FROM o
      UNION ALL
      SELECT order_id, 'payment', payment_id, paid_ms, 1, NULL::STRUCT(a DOUBLE), struct_pack(s := status) FROM p)
SELECT order_id, side, ref_id, ts_ms,
       (last(so IGNORE NULLS) OVER w).a AS last_amount, (last(sp IGNORE NULLS) OVER w).s AS last_status
FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, rk, ref_id ROWS UNBOUNDED PRECEDING)
"""


def unmatched_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments (one per payment_id) that name an order with no order event at all.

    A left anti join against the distinct order ids: the reconciliation side output
    of the payment join, which would otherwise drop these rows silently.
    """
    p = distinct_payments(payments(spark, base, ["payment_id", "order_id", "paid_ms", "pay_amount", "status"]))
    known = orders(spark, base, ["order_id"]).distinct()
    return p.join(known, "order_id", "left_anti").select("payment_id", "order_id", "paid_ms", "pay_amount", "status")


UNMATCHED_PAYMENTS_SQL = """
SELECT payment_id, order_id, paid_ms, pay_amount, status
FROM (SELECT DISTINCT ON (payment_id) * FROM payment_events) p
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.order_id = p.order_id)
"""
