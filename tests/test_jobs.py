"""Job runners that write sinks: every routed row reaches exactly its own sink."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from streamkit.plans import auth, broker, orders


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="streamkit-jobs-"), "out")


def test_traffic_alerts_write_both_sinks(spark, tables):
    base, out = tables("odd"), _out()
    orders.write_traffic_alerts(spark, base, out)
    alerts = spark.read.parquet(os.path.join(out, "tag=ALERT"))
    normal = spark.read.parquet(os.path.join(out, "tag=NORMAL"))
    assert alerts.where(~(F.col("total_amount") > 1000)).count() == 0
    assert normal.where(F.col("total_amount") > 1000).count() == 0
    assert alerts.count() + normal.count() == orders.traffic_alerts(spark, base).count()


def test_priority_routing_sinks_and_upper_case(spark, tables):
    base, out = tables("odd"), _out()
    broker.write_priority_routing(spark, base, out, upper=True)
    vip = spark.read.parquet(os.path.join(out, "route=VIP"))
    assert vip.where(~(F.col("level") > 8)).count() == 0
    both = spark.read.parquet(out)
    assert both.where(F.col("msg") != F.upper(F.col("msg"))).count() == 0
    assert both.count() == broker.priority_routing(spark, base).count()


def test_order_analysis_writes_windows_and_low_log_in_one_pass(spark, tables):
    base, out = tables("sf0.01"), _out()
    counts = broker.run_order_analysis(spark, base, out)
    assert counts["read"] == counts["parsed"] + counts["rejected"]
    assert counts["over_limit"] == counts["high"] + counts["low"]
    low = spark.read.parquet(os.path.join(out, "kind=low"))
    windows = spark.read.parquet(os.path.join(out, "kind=window"))
    assert low.count() == counts["low"] and windows.count() == counts["windows"]
    assert windows.count() == broker.order_analysis(spark, base).count()


def test_login_alerts_route_by_tier(spark, tables):
    base, out = tables("odd"), _out()
    auth.write_login_risk_alerts(spark, base, out)
    pri = spark.read.parquet(os.path.join(out, "route=priority"))
    assert pri.where(F.col("tier") != "VIP").count() == 0
    assert spark.read.parquet(out).count() == auth.failed_login_streak(spark, base).count()
