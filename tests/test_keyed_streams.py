"""Keyed stream jobs on made-up micro-batches: price boards, count windows, trading signals."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest

from streamkit.plans import ticks
from streamkit.session import COUNT_STATE_ROWS, state_on_disk
from streamkit.streaming import jobs, keyed

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def run(spark, tmp_path, schema, batches, start):
    """Feed the batches one at a time, with a stop and restart after each."""
    for rows in batches:
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        query = start(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()


def cut(rows, sizes):
    return [rows[sum(sizes[:i]):sum(sizes[:i + 1])] for i in range(len(sizes))]


def test_price_board_has_every_update_in_every_sink(spark, tmp_path):
    rng = random.Random(1)
    updates = [(rng.choice("abc"), i, rng.choice([None, 3, 4, 5, 9, 0])) for i in range(60)]
    run(spark, tmp_path, "sku string, update_seq long, price int", cut(updates, [1, 2, 30, 27]),
        lambda s, o, c: keyed.start_price_board(s, o, c, ("first", "second", "third")))
    want, seen = [], defaultdict(list)
    for sku, seq, price in updates:
        seen[sku].append((price, seq))
        known = [x for x in seen[sku] if x[0] is not None]
        low, high = min(known, default=(None, None)), min(((-p, s) for p, s in known), default=(None, None))
        want.append((seq, sku, price, len(seen[sku]), *low, -high[0] if known else None, high[1],
                     sum(p for p, _ in known) / len(known) if known else None))
    got = spark.read.parquet(f"{tmp_path}/out")
    for sink in ("first", "second", "third"):
        assert sorted(map(tuple, got.where(got.sink == sink).drop("sink").collect())) == want
    assert got.count() == 180


def test_price_board_handles_many_products_in_one_call():
    """Two micro-batches of 500 made-up products, whose figures are saved between them; one update comes twice."""
    saved, group = [], keyed.PriceBoard()
    group.state = SimpleNamespace(exists=lambda: bool(saved), get=lambda: saved[-1], update=saved.append)
    batches = [pd.DataFrame({"sku": [f"s{i}" for i in range(500)], "update_seq": range(n, n + 500), "price": price})
               for n, price in ((0, 4), (500, 2))]
    batches[1] = pd.concat([batches[0].tail(1), batches[1]])
    first, second = [pd.concat(group.handleInputRows((0,), iter([rows]), None)) for rows in batches]
    assert len(first) == len(second) == 500 and set(second["update_count"]) == {2} and set(second["avg_price"]) == {3.0}
    assert (second["min_seq"] == second["update_seq"]).all() and (second["max_seq"] == second["update_seq"] - 500).all()


@pytest.mark.parametrize("sizes", [[100], [3, 4, 1, 50, 42]])
def test_count_windows_close_at_every_nth_event(spark, tmp_path, sizes):
    rng = random.Random(2)
    events = [(f"o{i}", rng.choice(["u", "v", "w", None]), rng.choice([None, 1.0, 2.5]), rng.randrange(1000),
               START + timedelta(seconds=i // 2)) for i in range(95)]
    copies = [*events, *events[10:15]]
    run(spark, tmp_path, "order_id string, user_id string, amount double, event_ms long, ingest_ts timestamp",
        cut(copies, sizes), lambda s, o, c: keyed.start_count_windows(s, o, c, 4))
    want, by_user = [], defaultdict(list)
    batch_of = {e[0]: b for b, rows in reversed(list(enumerate(cut(copies, sizes)))) for e in rows}
    for e in sorted(events, key=lambda e: (batch_of[e[0]], e[4], e[3], e[0])):
        by_user[e[1]].append(e)
    for user, rows in by_user.items():
        for i in range(len(rows) // 4 if user else 0):
            part = rows[4 * i:4 * i + 4]
            amounts = [e[2] for e in part if e[2] is not None]
            want.append((user, i, part[0][4], part[-1][4], sum(amounts) if amounts else None))
    got = [(r.user_id, r.window_no, r.first_arrival.astimezone(timezone.utc), r.last_arrival.astimezone(timezone.utc), r.total_amount)
           for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert sorted(got) == sorted(want) and len(want) > 10


@pytest.fixture
def default_store(spark):
    """The session as Spark makes it, which keeps streaming state on the heap."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before, heap = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, heap)
    yield
    assert spark.conf.get(name) == heap
    spark.conf.set(name, before)


def test_count_windows_need_no_session_settings(spark, tmp_path, default_store):
    rows = [(f"o{i}", "u", 1.0, i, START) for i in range(5)]
    run(spark, tmp_path, "order_id string, user_id string, amount double, event_ms long, ingest_ts timestamp",
        cut(rows, [2, 3]), lambda s, o, c: keyed.start_count_windows(s, o, c, 4))
    assert [(r.window_no, r.total_amount) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(0, 4.0)]


def test_login_streaks_need_no_session_settings(spark, tmp_path, default_store):
    # Made-up attempts; the last one only moves the watermark past the others.
    rows = [("u", START + timedelta(seconds=i), "failure", "a", None) for i in range(3)] + [("v", jobs.END_OF_INPUT, None, "a", None)]
    run(spark, tmp_path, "user_id string, attempt_ts timestamp, outcome string, client_ip string, device string",
        [rows[:2], rows[2:], rows[3:]], jobs.start_failed_login_streaks)
    assert [r.user_id for r in spark.read.parquet(f"{tmp_path}/out").collect()] == ["u"]


def test_price_board_needs_no_session_settings(spark, tmp_path, default_store):
    run(spark, tmp_path, "sku string, update_seq long, price int", [[("a", 1, 5)], [("a", 2, 3)]],
        lambda s, o, c: keyed.start_price_board(s, o, c, ("only",)))
    assert sorted((r.update_seq, r.min_price, r.max_price) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [(1, 5, 5), (2, 3, 5)]


def test_state_rows_are_counted_only_where_the_session_says_so(spark):
    asked = spark.conf.get(COUNT_STATE_ROWS)
    with state_on_disk(spark):
        assert spark.conf.get(COUNT_STATE_ROWS) == asked == "true"
    spark.conf.unset(COUNT_STATE_ROWS)
    try:
        with state_on_disk(spark):
            assert spark.conf.get(COUNT_STATE_ROWS) == "false"
        assert spark.conf.get(COUNT_STATE_ROWS, None) is None
    finally:
        spark.conf.set(COUNT_STATE_ROWS, asked)


def test_running_spend_keeps_users_together(spark, tmp_path):
    schema = "order_id string, user_id string, amount double, event_ms long, ingest_ts timestamp"
    for part in range(2):
        rows = [(f"o{part}", f"u{i}", float(i), part, START + timedelta(seconds=part)) for i in range(3000)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/in")
        query = jobs.start_running_spend(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
        query.stop()
        assert 0 < kept <= jobs.USER_GROUPS
    got = {(r.user_id, r.event_ms): r.running_total for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(f"u{i}", part): float(i * (part + 1)) for i in range(3000) for part in range(2)}


TICKS = "symbol string, tick_ts timestamp, price double, volume long, venue string"


def test_late_ticks_add_and_remove_alerts(spark, tmp_path):
    at = lambda minute: START + timedelta(minutes=minute)
    jump, base = ("Q", at(12), 106.0, 50, "x"), ("Q", at(5), 100.0, 10, "x")
    current = lambda: sorted((r.symbol, r.signals) for r in jobs.read_trading_signals(spark, f"{tmp_path}/out").collect())
    for rows, want in [([jump, ("R", at(1), None, 5, "x")], []), ([base, base], [("Q", 1)]), ([("Q", at(11), 106.0, 500, "x")], [("Q", 1)]),
                       ([("Q", at(10), 106.0, 9000, "x")], [("Q", 1)]), ([("Q", at(9), 106.0, 99_000, "x")], [("Q", 1)])]:
        run(spark, tmp_path, TICKS, [rows], jobs.start_trading_signals)
        assert current() == want
    # The last tick's volume made later ones fall below the average, so their window lost its alert.
    alert, = jobs.read_trading_signals(spark, f"{tmp_path}/out").collect()
    assert alert.window_start.astimezone(timezone.utc) == at(0)


def test_signals_do_not_depend_on_order_or_batches(spark, tmp_path):
    rng = random.Random(3)
    rows = [(s, START + timedelta(seconds=rng.randrange(6000)), 100 * rng.uniform(0.97, 1.03), rng.randrange(100), "x")
            for s in "ab" for _ in range(150)]
    run(spark, tmp_path, TICKS, cut(rows + rows[:20], [5, 100, 1, 214]), jobs.start_trading_signals)
    want = ticks.signal_windows(ticks.surge_signals(spark.createDataFrame(rows, TICKS)))
    got = jobs.read_trading_signals(spark, f"{tmp_path}/out").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
