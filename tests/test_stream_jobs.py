"""Stream jobs on made-up micro-batches with results worked out by hand, restarted after each batch."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from streamkit.streaming import jobs

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)
RECORD = "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, broker_ts timestamp"


def run(spark, tmp_path, schema, batches, start):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        queries = start(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        for query in queries if isinstance(queries, tuple) else (queries,):
            query.processAllAvailable()
            query.stop()


def seconds(moment):
    return (moment.astimezone(timezone.utc) - START).total_seconds()


def test_sessions_span_batches_and_count_copies_once(spark, tmp_path):
    order = lambda oid, user, minute, amount: (oid, user, amount, START_MS + minute * 60_000)
    end = ("end", "end", 0.0, jobs.END_OF_INPUT_MS)
    run(spark, tmp_path, "order_id string, user_id string, amount double, event_ms long",
        [[order("a", "u", 0, 1.0), order("b", "u", 9, 2.0), order("c", "v", 3, None), order("x", None, 3, 9.0)],
         [order("b", "u", 9, 2.0), order("a", "u", 15, 4.0), order("d", "u", 26, 8.0)], [end], [end]], jobs.start_sessions)
    got = sorted((r.user_id, seconds(r.session_start) / 60, seconds(r.session_end) / 60, r.event_count, r.order_count, r.total_amount)
                 for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [("u", 0, 25, 3, 2, 7.0), ("u", 26, 36, 1, 1, 8.0), ("v", 3, 13, 1, 1, None)]


def test_login_streaks_in_time_order_over_batches(spark, tmp_path):
    attempt = lambda user, second, outcome: (user, START + timedelta(seconds=second), f"ip{second}", "phone", outcome)
    end = ("end", jobs.END_OF_INPUT, "ip", None, None)
    run(spark, tmp_path, "user_id string, attempt_ts timestamp, client_ip string, device string, outcome string",
        # u: three failures, one of them arriving late; v: a success in between arrives late; w: too slow.
        [[attempt("u", 0, "failure"), attempt("u", 20, "failure"), attempt("v", 0, "failure"), attempt("v", 2, "failure"), attempt("w", 0, "failure")],
         [attempt("u", 10, "failure"), attempt("v", 3, "failure"), attempt("v", 1, "success"), attempt("w", 1, "failure"), attempt("w", 300, "failure")],
         [end], [end]], jobs.start_failed_login_streaks)
    got = [(r.user_id, seconds(r.first_ts), seconds(r.last_ts), r.client_ip) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert got == [("u", 0, 20, "ip20")]


def test_relay_passes_every_position_once(spark, tmp_path):
    record = lambda partition, offset, value: ("source_topic", partition, offset, None, value, START)
    run(spark, tmp_path, RECORD, [[record(0, 1, "a"), record(0, 1, "a"), record(1, 1, "")], [record(0, 1, "a"), record(0, 0, "late"), record(1, 2, None)]],
        jobs.start_relay)
    got = sorted(((r.kafka_partition, r.kafka_offset, r.value) for r in spark.read.parquet(f"{tmp_path}/out").collect()))
    assert got == [(0, 0, "processed_late"), (0, 1, "processed_a"), (1, 1, "processed_"), (1, 2, None)]


def test_order_analysis_splits_high_low_and_rejected_records(spark, tmp_path):
    value = lambda order, amount, ms: f'{{"orderId":"{order}","amount":{amount},"timestamp":{ms}}}'
    record = lambda offset, text: ("orders", 0, offset, None, text, START)
    end = lambda offset: record(offset, value("end", 1e12, jobs.END_OF_INPUT_MS))
    run(spark, tmp_path, RECORD,
        [[record(0, value("a", 1500.0, START_MS)), record(1, value("b", 700.0, START_MS)), record(2, "{broken"), record(3, value("c", 10.0, START_MS))],
         [record(0, value("a", 1500.0, START_MS)), record(4, value("a", 2000.0, START_MS + 59_999)), record(5, value("a", 3000.0, START_MS + 60_000))],
         [end(6)], [end(7)]], jobs.start_order_analysis)
    windows = spark.read.parquet(f"{tmp_path}/out/windows").collect()
    assert sorted((r.order_id, seconds(r.window_start), r.total_amount, r.msg_count) for r in windows) == [("a", 0, 3500.0, 2), ("a", 60, 3000.0, 1)]
    side = spark.read.parquet(f"{tmp_path}/out/side").collect()
    assert sorted((r.kafka_offset, r.kind) for r in side) == [(1, "low"), (2, "rejected")]
