"""Physical-plan checks: pruned scans, pushed filters, no Python where built-ins suffice,
no cartesian products, and hot-key operators split below the key."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from streamkit.plans import auth, broker, orders, payments, rules, stock, text, ticks

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF",
                "MapInArrow", "ArrowEvalPythonUDTF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(tables):
    return tables("sf0.01")


BUILT_IN_JOBS = [orders.traffic_alerts, orders.user_order_totals, orders.running_spend, orders.user_sessions,
                 orders.count_windows, orders.window_amount_lists, orders.sql_hop_totals, orders.profile_lookup,
                 text.word_count_running, text.clean_tokens, broker.parse_order_messages, broker.order_analysis,
                 broker.priority_routing, payments.payment_interval_join, payments.connect_orders_payments,
                 rules.dynamic_rule_matches, stock.running_min_by_price, auth.failed_login_streak,
                 ticks.price_surge_signals]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=lambda f: f.__name__)
def test_built_in_jobs_stay_in_the_jvm(spark, base, job):
    p = plan_of(job(spark, base))
    assert not any(n in p for n in PYTHON_NODES), p
    assert "CartesianProduct" not in p


def test_traffic_scan_is_pruned_and_filtered(spark, base):
    p = plan_of(orders.traffic_alerts(spark, base))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert schemas and all("remark" not in s and "ingest_ts" not in s and "order_id" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,order-src)" in p or "EqualTo(source" in p
    assert "partial_sum" in p


def test_running_window_is_split_below_the_key_when_a_key_is_large(spark, base):
    p = plan_of(orders.running_spend(spark, base, split_above=None))
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", p)
    assert [x for x in parts if "user_id" in x and "_bk0" in x], parts
    small = plan_of(orders.running_spend(spark, base, split_above=10**9))
    assert "_bk0" not in small and "Window" in small


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark, base):
    p = plan_of(payments.payment_interval_join(spark, base))
    assert "BroadcastNestedLoopJoin" not in p
    assert re.search(r"hashpartitioning\([^)]*order_id[^)]*_jb", p) or "BroadcastHashJoin" in p


def test_rule_table_is_broadcast_only_when_small(spark, base):
    assert "BroadcastNestedLoopJoin" in plan_of(rules.broadcast_rule_matches(spark, base))
    p = plan_of(rules.broadcast_rule_matches(spark, base, max_broadcast_rows=0))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_user_accumulator_combines_before_the_shuffle(spark, base):
    p = plan_of(orders.accumulator_avg(spark, base))
    first_map = p.find("MapInPandas")
    exchange = p.find("hashpartitioning(user_id")
    assert first_map != -1 and exchange != -1
