"""No row is lost or repeated on its way: split scans, sinks, and half-written attempts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamkit.functions.masking import mask_email
from streamkit.operators.scan import Running, running_aggregate
from streamkit.plans import auth, broker, cdc, delivered, orders, reports, stock
from streamkit.sinks.custom import write_to_sink
from streamkit.sources.tables import load
from streamkit.streaming.jobs import read_batches, read_latest, read_synced

from .compare import same_rows


def test_split_scan_keeps_rows_with_null_keys_and_order_values(spark):
    rows = [("hot", i, 1) for i in range(200)] + [("a", None, 5), ("a", 3, 7), (None, None, 2), (None, 9, 4), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    totals = {"s": Running("sum", F.col("v")), "n": Running("count", F.lit(1))}
    whole, split = (sorted(map(tuple, running_aggregate(df, ["k"], [F.col("t")], b, totals).collect()), key=str)
                    for b in ([], [F.floor(F.col("t") / 10)]))
    assert split == whole and len(split) == len(rows)


def test_emails_with_line_breaks_are_masked(spark):
    # Made-up addresses.
    df = spark.createDataFrame([("jane\ndoe@example.com",), ("jane\n",), (None,)], "e string")
    assert [r[0] for r in df.select(mask_email(F.col("e"))).collect()] == ["***@example.com", "***", None]


def test_readers_skip_attempts_that_did_not_commit(spark, tmp_path):
    out = str(tmp_path / "out")
    spark.range(5).write.parquet(f"{out}/batch=0/attempt=b")
    spark.range(3).write.parquet(f"{out}/batch=1/attempt=c")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch=0/attempt=a")
    assert read_batches(spark, out).count() == 8 and read_latest(spark, out).count() == 3


@pytest.mark.parametrize("job, rows", [
    (delivered.traffic_alerts, orders.traffic_alerts), (delivered.vip_spend_alerts, orders.vip_spend_alerts),
    (delivered.priority_routing, broker.priority_routing), (delivered.login_risk_alerts, auth.login_risk_alerts),
    (delivered.quarantine_bad_messages, broker.quarantine_bad_messages), (delivered.order_analysis, broker.order_analysis),
    (delivered.daily_settlement, reports.daily_settlement), (delivered.late_order_side_output, reports.late_order_side_output),
    (delivered.rich_map_with_setup, stock.rich_map_with_setup), (delivered.cdc_apply, cdc.cdc_apply)])
def test_sinks_hold_every_row(spark, tables, job, rows):
    base = tables("sf0.001")
    got, want = job(spark, base), rows(spark, base)
    assert got.columns == want.columns
    assert same_rows(got.toPandas(), want.toPandas())[0]


def test_alert_files_hold_every_alert_once(spark, tables):
    base = tables("sf0.01")
    got = delivered.custom_sink_delivery(spark, base, {"name": "night-shift"}).toPandas()
    want = orders.traffic_alerts(spark, base).where("tag = 'ALERT'").drop("tag").toPandas()
    assert len(want) and same_rows(got[list(want.columns)], want)[0] and set(got.sink_name) == {"night-shift"}
    assert got.groupby("task").file.nunique().max() == got.groupby("file").task.nunique().max() == 1


def test_a_failed_sink_write_leaves_no_file(spark, tmp_path):
    rows = spark.range(100, numPartitions=4).select(F.when(F.col("id") == 60, F.raise_error(F.lit("stop"))).otherwise("row").alias("v"))
    with pytest.raises(Exception, match="stop"):
        write_to_sink(rows, "log_file", {"path": str(tmp_path)})
    assert not [p for p in tmp_path.iterdir() if not p.name.startswith(".")]


def test_feed_trail_takes_a_fold_of_the_user(spark, tables):
    events = reports.order_feed_trail(spark, tables("odd"), lambda e: "1", lambda n, e: str(int(n) + 1)).toPandas()
    counted = events.sort_values("event_ms").groupby("order_id").cumcount() + 1
    assert (events.trail.astype(int) == counted.reindex(events.index)).all() and counted.max() > 1
