"""Jobs whose result has no SQL statement, checked against brute force or a round trip."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from streamkit.functions.text import normalize_name_py
from streamkit.plans import orders, placement, profiles, stock
from streamkit.plans.common import ORDER_COLUMNS


def _mask_email(e):
    if e is None:
        return None
    return "***" + e[e.rindex("@"):] if "@" in e else "***"


def _mask_phone(p):
    if p is None:
        return None
    digits = sum(c.isascii() and c.isdigit() for c in p)
    out, seen = [], 0
    for c in p:
        if c.isascii() and c.isdigit():
            seen += 1
            out.append("*" if seen <= digits - 4 else c)
        else:
            out.append(c)
    return "".join(out)


def test_masking_equals_brute_force(spark, tables):
    base = tables("odd")
    raw = {r.user_id: r for r in spark.read.parquet(f"{base}/account_profiles.parquet").collect()}
    got = profiles.mask_profile_pii(spark, base).collect()
    assert len(got) == len(raw)
    for r in got:
        src = raw[r.user_id]
        assert r.email == _mask_email(src.email) and r.phone == _mask_phone(src.phone)
        assert (r.name, r.age, r.city) == (src.name, src.age, src.city)
        if src.email and "@" in src.email:
            assert src.email[: src.email.rindex("@")] not in r.email or src.email.startswith("***")


def test_name_normalisation_equals_brute_force(spark, tables):
    base = tables("odd")
    raw = {r.update_seq: r.product_name for r in spark.read.parquet(f"{base}/stock_updates.parquet").collect()}
    got = {r.update_seq: r.norm_name for r in stock.udf_scalar_map(spark, base).collect()}
    assert got == {k: normalize_name_py(v) for k, v in raw.items()}


def test_broker_messages_round_trip(spark, tables):
    base = tables("sf0.01")
    msgs = orders.topic_sink_encode(spark, base).collect()
    alerts = {(r.user_id, int(r.window_start.timestamp() * 1000)): (r.total_amount, r.event_count)
              for r in orders.traffic_alerts(spark, base).where(F.col("tag") == "ALERT").collect()}
    decoded = {}
    for m in msgs:
        v = json.loads(bytes(m.value).decode("utf-8"))
        assert m.topic == "alerts" and bytes(m.key).decode("utf-8") == v["user_id"]
        decoded[(v["user_id"], v["window_start"])] = (v["total_amount"], v["event_count"])
    assert decoded == alerts and len(msgs) == len(alerts)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_placement_laws_on_the_order_feed(spark, tables):
    base = tables("sf0.01")
    src = _sorted(orders.orders(spark, base, ORDER_COLUMNS).collect())
    by_user = placement.partition_by_user(spark, base).cache()
    assert _sorted(by_user.select(*ORDER_COLUMNS).collect()) == src
    assert by_user.groupBy("user_id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    a = _sorted(placement.partition_shuffle(spark, base).collect())
    b = _sorted(placement.partition_shuffle(spark, base).collect())
    assert a == b and _sorted(r[:-1] for r in a) == src
    reb = placement.partition_rebalance(spark, base)
    sizes = [r["count"] for r in reb.groupBy("part").count().collect()]
    inputs = orders.orders(spark, base, ORDER_COLUMNS).rdd.getNumPartitions()
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= inputs
    resc = placement.partition_rescale(spark, base)
    assert all(p // 2 == s for s, p in resc.select("src_part", "part").distinct().collect())


def test_labelled_lines_keep_the_format(spark, tables):
    from streamkit.plans.broker import text_sink_labels

    lines = [r.line for r in text_sink_labels(spark, tables("odd")).collect()]
    assert lines and all(re.match(r"^out> ", x) for x in lines)
