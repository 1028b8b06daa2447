"""Alerting and routing jobs run through to their sinks.

Each job computes its rows once, writes every row to the sink that its tag names, and
returns what the sinks hold.  Sinks are folders ``sink=<name>`` under a new folder in the
shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.udfs import data_records
from ..session import scratch_path
from ..sinks.custom import write_to_sink
from ..sources import cdc
from ..sources.tables import load
from ..streaming.changes import append_changes, read_changes
from ..streaming.jobs import read_synced
from . import auth, broker, orders, reports, stock, ticks


def deliver(rows: DataFrame, sink: Column, job: str) -> DataFrame:
    """Write each row to the sink named by ``sink`` in one pass, and read all sinks back."""
    spark = rows.sparkSession
    path = scratch_path(spark, job)
    rows.withColumn("sink", sink).write.partitionBy("sink").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def traffic_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Traffic windows in the ALERT and NORMAL sinks."""
    return deliver(orders.traffic_alerts(spark, base), F.col("tag"), "traffic-alerts")


def vip_spend_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Spending windows of VIP users in the ALERT and NORMAL sinks."""
    return deliver(orders.vip_spend_alerts(spark, base), F.col("tag"), "vip-spend-alerts")


def priority_routing(spark: SparkSession, base: str) -> DataFrame:
    """Events in the VIP and NORMAL sinks."""
    return deliver(broker.priority_routing(spark, base), F.col("route"), "priority-routing")


def login_risk_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Login alerts in the priority and normal sinks."""
    return deliver(auth.login_risk_alerts(spark, base), F.col("route"), "login-risk-alerts")


def trading_signal_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Surge alerts in the alert sink."""
    return deliver(ticks.trading_signal_alerts(spark, base), F.lit("alert"), "trading-signal-alerts")


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine table; good order messages go on to the ``orders`` sink in the same pass."""
    rows = broker.classified_orders(spark, base)
    return deliver(rows, F.when(F.col("reason").isNull(), "orders").otherwise("quarantine"), "order-messages") \
        .where(F.col("reason").isNotNull()).select("topic", "kafka_partition", "kafka_offset", "value", "reason")


def order_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Window totals in the main sink; low records go to the log sink in the same pass."""
    path = scratch_path(spark, "order-analysis")
    broker.run_order_analysis(spark, base, path)
    windows = spark.read.schema("order_id string, window_start timestamp, total_amount double, msg_count bigint, kind string") \
        .parquet(path).where("kind = 'window'")
    end = F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    return windows.select("order_id", "window_start", end.alias("window_end"), "total_amount", "msg_count")


def daily_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Settlement per day and method; payments of unknown orders go to a sink of their own."""
    sink = F.when(F.col("matched"), "settled").otherwise("unmatched")
    return reports.settlement_totals(deliver(reports.settled_payments(spark, base), sink, "settlement"))


def late_order_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Window totals per user; rows too late for their window go to a sink of their own."""
    sink = F.when(F.col("late"), "late").otherwise("in-time")
    return reports.lateness_totals(deliver(reports.orders_by_lateness(spark, base), sink, "orders-by-lateness"))


def rich_map_with_setup(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the per-task user map; its open and close records go to sinks of their own."""
    return data_records(deliver(stock.rich_map_output(spark, base), F.concat("_kind", F.lit("-records")), "rich-map"))


def custom_sink_delivery(spark: SparkSession, base: str, props: dict[str, str] | None = None) -> DataFrame:
    """ALERT windows handed to the log sink with its properties, as its files hold them."""
    props = props or {"name": "alert-sink"}
    path = scratch_path(spark, "alert-files")
    times = ["window_start", "window_end"]
    alerts = orders.traffic_alerts(spark, base).where("tag = 'ALERT'").drop("tag") \
        .withColumns({t: F.unix_micros(t) for t in times})
    write_to_sink(alerts, "log_file", {**props, "path": path, "tag": props["name"]})
    held = spark.read.schema(f"_sink string, {', '.join(f'{n} {t}' for n, t in alerts.dtypes)}").json(path)
    return held.withColumn("file", F.col("_metadata.file_name")).select(
        F.col("_sink").alias("sink_name"), "user_id", *[F.timestamp_micros(t).alias(t) for t in times], "total_amount",
        "event_count", F.regexp_extract("file", r"part-(\d+)-", 1).cast("int").alias("task"), "file")


def sync_user_table(log: DataFrame, target: str) -> int | None:
    """Append the changes of ``log`` that ``target`` lacks; returns the last applied position.

    The highest position in the table tells where the last run stopped, so a run after a stop
    applies only what follows, and a run with nothing new writes nothing.  The result is null
    while no change was ever applied; the table then does not exist yet.
    """
    spark = log.sparkSession
    try:
        applied = read_changes(spark, target).agg(F.max("last_pos")).first()[0]
    except FileNotFoundError:
        applied = None
    changes = cdc.decode(log if applied is None else log.where(F.col("log_pos") > applied))
    newest = cdc.row_id(changes).where("id IS NOT NULL").agg(F.max("log_pos")).first()[0]
    if newest is None:
        return applied
    append_changes(cdc.merge_changes(changes), target, newest)
    return newest


def cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """The user table, brought up to date from its change log."""
    log, target = load(spark, base, "change_log", ["log_pos", "payload"]), scratch_path(spark, "user-table")
    if sync_user_table(log, target) is None:
        return cdc.apply_changes(cdc.decode(log))
    return read_synced(spark, target)
