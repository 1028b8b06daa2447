"""Streaming operators on micro-batches built here, fed one file at a time into a watched folder."""

from __future__ import annotations

import datetime
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from streamkit.streaming import jobs

ORDER_SCHEMA = pa.schema([("order_id", pa.string()), ("user_id", pa.string()), ("amount", pa.float64()),
                          ("event_ms", pa.int64()), ("source", pa.string()),
                          ("ingest_ts", pa.timestamp("us", tz="UTC")), ("remark", pa.string())])


class Feeder:
    """Writes each micro-batch as one Parquet file and moves it into the watched folder."""

    def __init__(self, root: str, schema: pa.Schema):
        self.root, self.schema, self.n = root, schema, 0
        self.watched = os.path.join(root, "in")
        os.makedirs(self.watched, exist_ok=True)

    def push(self, rows: list[dict]) -> None:
        staged = os.path.join(self.root, f"stage-{self.n:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=self.schema), staged)
        os.rename(staged, os.path.join(self.watched, f"part-{self.n:04d}.parquet"))
        self.n += 1


def order(oid, uid, amount, ms, source="order-src"):
    return {"order_id": oid, "user_id": uid, "amount": amount, "event_ms": ms, "source": source,
            "ingest_ts": pd.Timestamp(ms, unit="ms", tz="UTC"), "remark": None}


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="streamkit-test-")


def _spark_schema(spark):
    return spark.createDataFrame(pd.DataFrame({f.name: pd.Series(dtype="object") for f in ORDER_SCHEMA}),
                                 "order_id string, user_id string, amount double, event_ms bigint, source string, "
                                 "ingest_ts timestamp, remark string").schema


def test_late_rows_are_dropped_and_open_windows_wait(spark, run_dir):
    """Made-up micro-batches of (second, value), watermark delay 0, 10-second windows."""
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    batches = [[(1, 1)], [(25, 2)], [(2, 10)], [(3, 100), (21, 4)], [(45, 8)]]
    for i, batch in enumerate(batches):
        feed.push([order(f"o{i}-{t}", "u", float(v), t * 1000) for t, v in batch])
        q = jobs.start_traffic_windows([spark.readStream.schema(schema).parquet(feed.watched)], out, ck,
                                       delay="0 seconds")
        q.processAllAvailable()
        q.stop()
    got = {int(r.window_start.timestamp()): r.total_amount for r in spark.read.parquet(out).collect()}
    assert got[20] == 6.0
    assert got[0] in (1.0, 11.0)
    assert 40 not in got and all(v < 100 for v in got.values())


def test_end_of_input_record_closes_every_window(spark, run_dir):
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    q = jobs.start_traffic_windows([spark.readStream.schema(schema).parquet(feed.watched)], out, ck, delay="1 hour")
    feed.push([order("a", "u", 5.0, 1000), order("b", "u", 7.0, 3000), order("c", "v", 2000.0, 15000)])
    q.processAllAvailable()
    end = order("end", "end", 0.0, jobs.END_OF_INPUT_MS)
    end["ingest_ts"] = pd.Timestamp("2262-01-01", tz="UTC")
    for _ in range(2):
        feed.push([end])
        q.processAllAvailable()
    q.stop()
    got = sorted((r.user_id, r.total_amount, r.tag) for r in spark.read.parquet(out).collect())
    assert got == [("u", 12.0, "NORMAL"), ("v", 2000.0, "ALERT")]


def test_dedup_survives_restart(spark, run_dir):
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")

    def start():
        return jobs.start_dedup(spark.readStream.schema(schema).parquet(feed.watched), out, ck)

    q = start()
    feed.push([order("a", "u", 1.0, 1000), order("a", "u", 1.0, 1000), order("b", "u", 2.0, 2000)])
    q.processAllAvailable()
    q.stop()
    q = start()
    feed.push([order("a", "u", 1.0, 1000), order("c", "u", 3.0, 3000)])
    q.processAllAvailable()
    q.stop()
    assert sorted(r.order_id for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_running_spend_state_continues_after_restart(spark, run_dir):
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")

    def start():
        return jobs.start_running_spend(spark.readStream.schema(schema).parquet(feed.watched), out, ck)

    q = start()
    feed.push([order("a", "u", 1.0, 1000), order("b", "u", None, 2000), order("x", None, 9.0, 2000)])
    q.processAllAvailable()
    q.stop()
    q = start()
    feed.push([order("c", "u", 4.0, 500)])
    q.processAllAvailable()
    q.stop()
    got = sorted((r.order_id, r.running_total) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1.0), ("b", 1.0), ("c", 5.0)]


def test_rule_changes_apply_from_the_next_micro_batch(spark, run_dir):
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    rules_path = os.path.join(run_dir, "rules")
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    rule_schema = "rule_id string, op string, operand double, valid_from timestamp, valid_to timestamp"
    t0 = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    spark.createDataFrame([("big", "gt", 100.0, t0, None)], rule_schema).write.parquet(rules_path)
    q = jobs.start_dynamic_rule_matches(spark.readStream.schema(schema).parquet(feed.watched), rules_path, out, ck)
    feed.push([order("a", "u", 150.0, 1000), order("b", "u", 50.0, 2000)])
    q.processAllAvailable()
    spark.createDataFrame([("big", "gt", 10.0, t0, None)], rule_schema).write.mode("overwrite").parquet(rules_path)
    feed.push([order("c", "u", 50.0, 3000)])
    q.processAllAvailable()
    q.stop()
    got = sorted((r.order_id, r.operand) for r in spark.read.parquet(out).collect())
    assert got == [("a", 100.0), ("c", 10.0)]


def test_generated_records(spark):
    from pyspark.sql import functions as F

    from streamkit.sources.generator import generate

    g = generate(spark, 100, lambda i: F.concat(F.lit("data -> "), i.cast("string")), partitions=4)
    rows = sorted((r["index"], r["value"]) for r in g.collect())
    assert len(rows) == 100 and rows[0] == (0, "data -> 0") and rows[-1] == (99, "data -> 99")


def test_custom_stream_source_replays_exactly_once(spark, run_dir):
    from streamkit.sources.custom import read_indexed_records

    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")

    def run():
        src = read_indexed_records(spark, 100, prefix="data -> ", parallelism=3)
        q = src.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
        q.awaitTermination()

    run()
    run()
    rows = sorted((r["index"], r["value"]) for r in spark.read.parquet(out).collect())
    assert rows == [(i, f"data -> {i}") for i in range(100)]


def test_global_totals_stream_ends_with_the_batch_totals(spark, run_dir):
    feed = Feeder(run_dir, ORDER_SCHEMA)
    schema = _spark_schema(spark)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")

    def start():
        return jobs.start_global_totals(spark.readStream.schema(schema).parquet(feed.watched), out, ck)

    q = start()
    feed.push([order("a", "u", 1.5, 1000), order("a", "u", 1.5, 1000), order("b", None, None, 500)])
    q.processAllAvailable()
    q.stop()
    q = start()
    feed.push([order("c", "v", 4.0, 9000)])
    q.processAllAvailable()
    q.stop()
    row = jobs.read_latest(spark, out).collect()
    assert [tuple(r) for r in row] == [(4, 3, 7.0, 500, 9000)]


def test_new_files_become_numbered_lines_once(spark, run_dir):
    from streamkit.sources.text_files import new_files_stream

    watched = os.path.join(run_dir, "in")
    os.makedirs(watched)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")

    def drop(name: str, data: bytes) -> None:
        # Made-up file contents, invented for this test.
        staged = os.path.join(run_dir, name)
        with open(staged, "wb") as fh:
            fh.write(data)
        os.rename(staged, os.path.join(watched, name))

    def start():
        return jobs.start_line_files(new_files_stream(spark, watched), out, ck, strip_prefix=watched)

    q = start()
    drop("a.txt", b"one\n\ntwo  \n")
    q.processAllAvailable()
    q.stop()
    q = start()
    drop("b.txt", b"x\ty")
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in jobs.read_batches(spark, out).select("file_path", "line_no", "line").collect())
    assert got == [("/a.txt", 1, "one"), ("/a.txt", 2, ""), ("/a.txt", 3, "two  "), ("/b.txt", 1, "x\ty")]


PAYMENT_SCHEMA = pa.schema([("payment_id", pa.string()), ("order_id", pa.string()), ("paid_ms", pa.int64()),
                            ("pay_amount", pa.float64()), ("method", pa.string()), ("status", pa.string())])


def test_stream_join_drops_state_behind_the_watermarks(spark, run_dir):
    orders_in = Feeder(os.path.join(run_dir, "o"), ORDER_SCHEMA)
    pays_in = Feeder(os.path.join(run_dir, "p"), PAYMENT_SCHEMA)
    o_schema = _spark_schema(spark)
    p_schema = "payment_id string, order_id string, paid_ms bigint, pay_amount double, method string, status string"
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    q = jobs.start_payment_join(spark.readStream.schema(o_schema).parquet(orders_in.watched),
                                spark.readStream.schema(p_schema).parquet(pays_in.watched), out, ck, delay="1 hour")
    hour = 3_600_000
    base_ms = 1_772_323_200_000  # 2026-03-01; a row at or before the first watermark (epoch 0) counts as late
    state = []
    for step in range(4):
        t = base_ms + step * 10 * hour
        orders_in.push([order(f"o{step}-{i}", "u", 1.0, t + i) for i in range(20)])
        pays_in.push([{"payment_id": f"p{step}-{i}", "order_id": f"o{step}-{i}", "paid_ms": t + i + 1000,
                       "pay_amount": 1.0, "method": "card", "status": "SUCCESS"} for i in range(20)])
        q.processAllAvailable()
        state.append(sum(op["numRowsTotal"] for op in q.lastProgress["stateOperators"]))
    q.stop()
    assert spark.read.parquet(out).count() == 80
    # Four rounds of rows went in; old rounds left the state once the watermarks passed them.
    assert state[-1] < 4 * 40 and state[-1] <= state[1]


def test_rich_map_on_a_stream_opens_and_closes_per_task(spark, run_dir):
    from pyspark.sql import types as T

    from streamkit.operators.udfs import RichFunction, rich_map

    class Double(RichFunction):
        def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"order_id": pdf["order_id"], "twice": pdf["amount"] * 2})

    feed = Feeder(run_dir, ORDER_SCHEMA)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    stream = spark.readStream.schema(_spark_schema(spark)).parquet(feed.watched)
    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("twice", T.DoubleType())])
    mapped = rich_map(stream.select("order_id", "amount"), Double, schema)
    q = mapped.writeStream.format("parquet").option("checkpointLocation", ck).start(out)
    for i in range(2):
        feed.push([order(f"o{i}", "u", 1.5 + i, 1_772_323_200_000 + i)])
        q.processAllAvailable()
    q.stop()
    rows = spark.read.parquet(out).collect()
    assert sorted((r.order_id, r.twice) for r in rows if r._kind == "data") == [("o0", 3.0), ("o1", 5.0)]
    opens = sum(r._kind == "open" for r in rows)
    assert opens >= 2 and opens == sum(r._kind == "close" for r in rows)
