"""Rule-matching jobs: order amounts against a small rule table, with or without validity times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, match_rules
from ..sources.tables import load
from .common import distinct_order_events, orders

MATCH_COLUMNS = ["order_id", "event_ms", "amount", "rule_id", "op", "operand", "valid_from"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return distinct_order_events(orders(spark, base, ["order_id", "event_ms", "amount", "ingest_ts"])).drop("ingest_ts")


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "routing_rules", ["rule_id", "op", "operand", "valid_from", "valid_to"])


def broadcast_rule_matches(spark: SparkSession, base: str,
                           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every (event, rule row) where the event's amount satisfies the rule; validity ignored."""
    m = match_rules(_events(spark, base), _rules(spark, base), "amount", max_broadcast_rows=max_broadcast_rows)
    return m.select(*MATCH_COLUMNS)


_RULE_MATCH = """
o.amount IS NOT NULL AND (
  (r.op = 'gt' AND o.amount > r.operand) OR (r.op = 'ge' AND o.amount >= r.operand)
  OR (r.op = 'lt' AND o.amount < r.operand) OR (r.op = 'le' AND o.amount <= r.operand)
  OR (r.op = 'eq' AND o.amount = r.operand)
  OR (r.op = 'even' AND o.amount = floor(o.amount) AND o.amount % 2 = 0))
"""
_EVENTS = """
WITH o AS (SELECT DISTINCT ON (order_id, event_ms) order_id, event_ms, amount FROM order_events
           ORDER BY order_id, event_ms, ingest_ts)
"""
BROADCAST_RULE_MATCHES_SQL = _EVENTS + f"""
SELECT o.order_id, o.event_ms, o.amount, r.rule_id, r.op, r.operand, r.valid_from
FROM o JOIN routing_rules r ON {_RULE_MATCH}
"""


def valid_at(event_time, valid_from: str = "valid_from", valid_to: str = "valid_to"):
    """Rule version valid at the event time: ``valid_from <= t < valid_to`` (null end = open)."""
    return (F.col(valid_from) <= event_time) & (F.col(valid_to).isNull() | (event_time < F.col(valid_to)))


def dynamic_rule_matches(spark: SparkSession, base: str,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """As ``broadcast_rule_matches``, each event tested only against rule versions valid at its time."""
    m = match_rules(_events(spark, base), _rules(spark, base), "amount",
                    extra=valid_at(F.timestamp_millis(F.col("event_ms"))), max_broadcast_rows=max_broadcast_rows)
    return m.select(*MATCH_COLUMNS)


DYNAMIC_RULE_MATCHES_SQL = _EVENTS + f"""
SELECT o.order_id, o.event_ms, o.amount, r.rule_id, r.op, r.operand, r.valid_from
FROM o JOIN routing_rules r ON {_RULE_MATCH}
 AND r.valid_from <= (epoch_ms(o.event_ms) AT TIME ZONE 'UTC')
 AND (r.valid_to IS NULL OR (epoch_ms(o.event_ms) AT TIME ZONE 'UTC') < r.valid_to)
"""
