"""Operator tests on small inputs built here: golden examples, edge cases and laws."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.functions.json_fields import integer_field, lenient_integer_field, parse, string_field
from streamkit.functions.masking import mask_email, mask_phone
from streamkit.functions.text import normalize_name, normalize_name_py
from streamkit.functions.tokenize import clean_tokens, split_words
from streamkit.operators import partitioning as P
from streamkit.operators.chain import apply_chain
from streamkit.operators.dedup import dedup_by_key
from streamkit.operators.scan import Running, running_aggregate
from streamkit.operators.sort import global_sort_with_position
from streamkit.operators.udfs import RichFunction, aggregate_with, data_records, lifecycle_records, rich_map
from streamkit.operators.windows import session_starts, sliding
from streamkit.plans.broker import conform
from streamkit.plans.orders import CountSumMean
from streamkit.sources import cdc


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------- tokenizers

def test_split_words_classic_rule(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a  b  ",), ("Hello Java",), ("a\tb c",)], "line string")
    got = [r[0] for r in df.select(split_words(F.col("line"))).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["Hello", "Java"], ["a\tb", "c"]]


def test_word_count_golden(spark):
    df = spark.createDataFrame([("Hello Java",), ("Hello Stream",), ("Hello World",)], "line string")
    words = df.select(F.explode(split_words(F.col("line"))).alias("w"))
    assert dict(rows(words.groupBy("w").count())) == {"Hello": 3, "Java": 1, "Stream": 1, "World": 1}


def test_rolling_word_count_golden(spark):
    df = spark.createDataFrame([(0, "Hello Java"), (1, "Hello Stream"), (2, "Hello World")], "seq long, line string")
    toks = df.select("seq", F.posexplode(split_words(F.col("line"))).alias("pos", "w"))
    r = running_aggregate(toks, ["w"], [F.col("seq"), F.col("pos")], [F.col("seq")], {"n": Running("count", F.lit(1))})
    got = rows(r.orderBy("seq", "pos"), "w", "n")
    assert got == [("Hello", 1), ("Java", 1), ("Hello", 2), ("Stream", 1), ("Hello", 3), ("World", 1)]


def test_clean_tokens_golden_and_whitespace(spark):
    df = spark.createDataFrame([("Hello Stream",), ("  Hello Big Data  ",), ("",), ("Stream  UDF   Demo",),
                                ("\t x y 　",)], "line string")
    got = [t for r in df.select(clean_tokens(F.col("line"))).collect() for t in r[0]]
    assert got == ["Hello", "Stream", "Hello", "Big", "Data", "Stream", "UDF", "Demo", "x y", "　"]


# ---------------------------------------------------------------- row operators


def test_chain_golden(spark):
    df = spark.createDataFrame([(v,) for v in [1, 15, 8, 20, 5, 30]], "value int")
    cfg = '[{"step": "filter_min", "params": {"min": 10}}, {"step": "map_prefix", "params": {"prefix": "A"}}]'
    assert sorted(r[0] for r in apply_chain(df, cfg, "value").collect()) == ["A:15", "A:20", "A:30"]
    defaults = apply_chain(df, '[{"step": "filter_min"}, {"step": "map_prefix"}]', "value")
    assert sorted(r[0] for r in defaults.collect())[0] == "val:1"
    with pytest.raises(ValueError):
        apply_chain(df, '[{"step": "no_such_step"}]', "value")


# ---------------------------------------------------------------- running aggregates

def test_running_sum_golden(spark):
    df = spark.createDataFrame([(i, w, 1) for i, w in enumerate(["Hello", "Stream", "Hello", "Stream", "Java"])],
                               "seq long, word string, n int")
    r = running_aggregate(df, ["word"], [F.col("seq")], [F.floor(F.col("seq") / 2)], {"s": Running("sum", F.col("n"))})
    assert rows(r.orderBy("seq"), "word", "s") == [("Hello", 1), ("Stream", 1), ("Hello", 2), ("Stream", 2), ("Java", 1)]


def _min_and_min_by(spark, data):
    df = spark.createDataFrame([(i, *d) for i, d in enumerate(data)], "seq long, name string, price int, stock int")
    first = F.struct("name", "stock")
    r = running_aggregate(df, ["name"], [F.col("seq")], [F.col("seq")], {
        "minp": Running("min", F.col("price")), "first": Running("first", first),
        "minby": Running("min", F.struct(F.col("price").alias("p"), F.col("seq").alias("s"), F.col("stock").alias("st"))),
        "maxby": Running("max", F.struct(F.col("price").alias("p"), (-F.col("seq")).alias("s"),
                                         F.col("stock").alias("st")))})
    return r.orderBy("seq").collect()


def test_min_keeps_first_record_and_min_by_keeps_whole_record(spark):
    last = [r for r in _min_and_min_by(spark, [("phone", 5000, 100), ("pc", 8000, 50), ("phone", 4500, 150)])
            if r.name == "phone"][-1]
    assert (last.minp, last.first.stock) == (4500, 100)
    assert (last.minby.p, last.minby.st) == (4500, 150)


def test_min_by_and_max_by_ties_keep_earliest(spark):
    last = _min_and_min_by(spark, [("k", 5000, 100), ("k", 4500, 150), ("k", 4500, 7), ("k", 5000, 9)])[-1]
    assert (last.minby.p, last.minby.st) == (4500, 150)
    assert (last.maxby.p, last.maxby.st) == (5000, 100)


@pytest.mark.parametrize("bucket_width", [1, 3, 50])
def test_split_scan_equals_single_pass_scan(spark, bucket_width):
    rnd = random.Random(bucket_width)
    data = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), i, rnd.choice([None, 1.5, -2.0, 3.25, 10.0]))
            for i in range(300)]
    df = spark.createDataFrame(data, "k string, seq long, v double")
    aggs = {"s": Running("sum", F.col("v")), "c": Running("count", F.col("v")), "mn": Running("min", F.col("v")),
            "mx": Running("max", F.col("v")), "f": Running("first", F.col("v")),
            "l": Running("last_non_null", F.col("v"))}
    got = running_aggregate(df, ["k"], [F.col("seq")], [F.floor(F.col("seq") / bucket_width)], aggs)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "seq", "v", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"),
                     F.min("v").over(w).alias("mn"), F.max("v").over(w).alias("mx"), F.first("v").over(w).alias("f"),
                     F.last("v", ignorenulls=True).over(w).alias("l"))
    cols = ["k", "seq", "v", "s", "c", "mn", "mx", "f", "l"]
    assert sorted(rows(got, *cols), key=str) == sorted(rows(want, *cols), key=str)


# ---------------------------------------------------------------- windows

def test_sliding_windows_boundaries(spark):
    df = spark.createDataFrame([(t,) for t in [0, 10, 21]], "t long").withColumn("ts", F.timestamp_seconds("t"))
    w = sliding(df, F.col("ts"), "10 seconds", "5 seconds", [], [F.count(F.lit(1)).alias("n")])
    got = sorted((int(r.window_start.timestamp()), r.n) for r in w.collect())
    assert got == [(-5, 1), (0, 1), (5, 1), (10, 1), (15, 1), (20, 1)]


def test_sessions_merge_at_exact_gap(spark):
    df = spark.createDataFrame([("u", t * 1000) for t in [0, 10, 21]], "k string, ms long")
    s = session_starts(df, ["k"], "ms", 10_000, [F.col("ms")], bucket_ms=10_000)
    assert sorted(rows(s, "ms", "session_start_ms")) == [(0, 0), (10_000, 0), (21_000, 21_000)]


def test_sessions_match_brute_force_with_small_buckets(spark):
    rnd = random.Random(7)
    data = []
    for k in ["hot", "a", "b"]:
        t = 0
        for _ in range(120 if k == "hot" else 20):
            t += rnd.choice([0, 1, 3, 5, 6, 11, 40])
            data.append((k, t))
    df = spark.createDataFrame(data, "k string, ms long")
    got = sorted(rows(session_starts(df, ["k"], "ms", 5, [F.col("ms")], bucket_ms=7), "k", "ms", "session_start_ms"))
    want = []
    for k in ["hot", "a", "b"]:
        prev, start = None, None
        for _, t in sorted(x for x in data if x[0] == k):
            if prev is None or t - prev > 5:
                start = t
            want.append((k, t, start))
            prev = t
    assert got == sorted(want)


# ---------------------------------------------------------------- patterns


# ---------------------------------------------------------------- joins


RULES = [("rule1", "gt", 100.0), ("rule2", "lt", 0.0), ("rule3", "even", None), ("rule4", "xx", 1.0)]


# ---------------------------------------------------------------- placement

def test_modulo_and_range_partitions(spark):
    df = spark.createDataFrame([(v,) for v in [1, 5, 8, 2, 6, 9, 3, 4, 7]], "value long")
    m = P.partition_custom(df, 3, P.java_mod_partition(F.col("value"), 3))
    assert sorted((r.part, r.value) for r in m.collect()) == sorted(
        [(0, 3), (0, 6), (0, 9), (1, 1), (1, 4), (1, 7), (2, 2), (2, 5), (2, 8)])
    parts = m.rdd.glom().collect()
    assert [sorted(r.value for r in p) for p in parts] == [[3, 6, 9], [1, 4, 7], [2, 5, 8]]
    r = P.partition_custom(df, 3, P.range_partition_index(F.col("value"), [3, 6, 9]))
    assert [sorted(x.value for x in p) for p in r.rdd.glom().collect()] == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
    neg = spark.createDataFrame([(-4,)], "value long")
    assert P.partition_custom(neg, 3, P.java_mod_partition(F.col("value"), 3)).collect()[0].part == 2


def test_shuffle_is_even_repeatable_and_spreads_a_hot_key(spark):
    df = spark.range(0, 80_000, 1, 4).withColumn("k", F.when(F.col("id") % 3 == 0, "x").otherwise(F.col("id").cast("string")))
    a = P.partition_shuffle(df, 8, seed=9)
    counts = dict(rows(a.groupBy("part").count()))
    assert all(0.9 * 10_000 <= c <= 1.1 * 10_000 for c in counts.values()) and len(counts) == 8
    b = P.partition_shuffle(df, 8, seed=9)
    assert sorted(rows(a, "id", "part")) == sorted(rows(b, "id", "part"))
    assert a.where("k = 'x'").select("part").distinct().count() == 8


def test_rebalance_deals_round_robin(spark):
    df = spark.range(0, 64, 1, 16)
    sizes = sorted(dict(rows(P.partition_rebalance(df, 3).groupBy("part").count())).values())
    assert sum(sizes) == 64 and max(sizes) - min(sizes) <= 16


@pytest.mark.parametrize("m,n", [(2, 4), (4, 2), (3, 6)])
def test_rescale_slice_rule(spark, m, n):
    out = P.partition_rescale(spark.range(0, 120, 1, 5), m, n)
    pairs = set(rows(out, "src_part", "part"))
    if n >= m:
        k = n // m
        assert all(i * k <= p < i * k + k for i, p in pairs)
    else:
        k = m // n
        assert all(p == i // k for i, p in pairs)
    assert out.count() == 120
    assert all(p == actual for p, actual in rows(out.withColumn("actual", F.spark_partition_id()), "part", "actual"))


def test_partition_by_key_groups_keys(spark):
    df = spark.createDataFrame([(i % 7 if i % 5 else None, i) for i in range(200)], "k long, v long")
    out = P.partition_by_key(df, 4, "k")
    assert out.groupBy("k").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0


# ---------------------------------------------------------------- sort, dedup

def test_global_sort_positions_are_dense_and_ordered(spark):
    rnd = random.Random(1)
    df = spark.createDataFrame([(rnd.randrange(0, 50), f"o{rnd.randrange(0, 5)}") for _ in range(500)],
                               "t long, o string")
    out = global_sort_with_position(df, [F.col("t"), F.col("o")]).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(500))
    assert [(r.t, r.o) for r in out] == sorted((r.t, r.o) for r in df.collect())


def test_dedup_keeps_earliest_copy(spark):
    df = spark.createDataFrame([("o1", 1, 5, "late"), ("o1", 1, 2, "early"), ("o2", 1, 3, "only")],
                               "order_id string, event_ms long, ingest long, tag string")
    got = sorted(rows(dedup_by_key(df, ["order_id", "event_ms"], prefer=["ingest"]), "order_id", "tag"))
    assert got == [("o1", "early"), ("o2", "only")]


# ---------------------------------------------------------------- functions

def test_masking_examples_and_idempotence(spark):
    # Made-up email addresses and phone numbers, invented for this test.
    df = spark.createDataFrame([("a.b@c@example.com", "+1-555-351-5668"), ("no-at-sign", "12"), (None, None)],
                               "email string, phone string")
    once = df.select(mask_email(F.col("email")).alias("email"), mask_phone(F.col("phone")).alias("phone"))
    assert rows(once) == [("***@example.com", "+*-***-***-5668"), ("***", "12"), (None, None)]
    twice = once.select(mask_email(F.col("email")).alias("email"), mask_phone(F.col("phone")).alias("phone"))
    assert rows(twice) == rows(once)


def test_normalize_name(spark):
    s = "  Ｕｌｔｒａ　Laptop\t 91 "
    assert normalize_name_py(s) == "ultra laptop 91"
    df = spark.createDataFrame([(s,), (None,)], "n string")
    assert [r[0] for r in df.select(normalize_name("n")).collect()] == ["ultra laptop 91", None]
    assert normalize_name_py(normalize_name_py(s)) == normalize_name_py(s)


def test_json_fields_types(spark):
    # Made-up event payloads, some deliberately not JSON, invented for this test.
    df = spark.createDataFrame([('{"level": 9, "id": "x"}',), ('{"level": "9", "id": 5}',), ('{"level": 9.0}',),
                                ('{"level": " 9"}',), ("level=9",), ('{"level": null}',)], "v string")
    v = parse(F.col("v"))
    got = rows(df.select(lenient_integer_field(v, "level").alias("l"), integer_field(v, "level").alias("i"),
                         string_field(v, "id").alias("s")))
    assert got == [(9, 9, "x"), (9, None, None), (None, None, None), (None, None, None), (None, None, None),
                   (None, None, None)]


def test_conform_defaults_and_required(spark):
    df = spark.createDataFrame([("t", 0, 1, "o1", 5.0, 10, None)],
                               "topic string, kafka_partition int, kafka_offset long, order_id string, amount double, "
                               "event_ms long, currency string")
    out = conform(df, defaults={"currency": "CNY"}).collect()[0]
    assert (out.user_id, out.currency) == (None, "CNY")
    with pytest.raises(ValueError):
        conform(df.drop("amount"))


# ---------------------------------------------------------------- user functions

class _Triple(RichFunction):
    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"v": pdf["value"] * 3})


def test_rich_map_opens_and_closes_once_per_task(spark):
    df = spark.range(1, 6, 1, 2).withColumnRenamed("id", "value")
    out = rich_map(df, _Triple, T.StructType([T.StructField("v", T.LongType())])).cache()
    assert sorted(r.v for r in data_records(out).collect()) == [3, 6, 9, 12, 15]
    life = rows(lifecycle_records(out), "kind", "task")
    assert sorted(life) == [("close", 0), ("close", 1), ("open", 0), ("open", 1)]


def test_accumulator_does_not_depend_on_partitioning(spark):
    rnd = random.Random(4)
    data = [(rnd.choice(["hot"] * 5 + ["a", "b"]), rnd.choice([None, 1.0, 2.5, -4.0])) for _ in range(400)]
    df = spark.createDataFrame(data, "user_id string, amount double")
    fields = [T.StructField("user_id", T.StringType())]
    one = sorted(rows(aggregate_with(df.repartition(1), ["user_id"], CountSumMean(), fields)))
    many = sorted(rows(aggregate_with(df.repartition(7), ["user_id"], CountSumMean(), fields)))
    assert [r[:2] for r in one] == [r[:2] for r in many]
    assert all(abs((x[2] or 0) - (y[2] or 0)) < 1e-9 for x, y in zip(one, many))
    want = {}
    for k, a in data:
        n, s = want.get(k, (0, 0.0))
        want[k] = (n + (a is not None), s + (a or 0.0))
    assert {r[0]: (r[1], round(r[2], 9)) for r in one} == {k: (n, round(s, 9)) for k, (n, s) in want.items()}


# ---------------------------------------------------------------- change records

def _changes(spark, recs):
    schema = "log_pos long, payload string"
    return cdc.decode(spark.createDataFrame(recs, schema))


def _payload(op, before, after, pos):
    import json

    return json.dumps({"op": op, "before": before, "after": after,
                       "source": {"db": "shop", "table": "user", "pos": pos}, "ts_ms": pos})


def test_cdc_apply_and_replay_is_a_no_op(spark):
    # Made-up change records of a user table, invented for this test.
    recs = [(1, _payload("c", None, {"id": 1, "name": "A", "email": "a@x"}, 1)),
            (2, _payload("u", {"id": 1, "name": "A", "email": "a@x"}, {"id": 1, "name": " B ", "email": None}, 2)),
            (3, _payload("c", None, {"id": 2, "name": "C", "email": "c@x"}, 3)),
            (4, _payload("d", {"id": 2, "name": "C", "email": "c@x"}, None, 4)),
            (5, '{"op":"c","before":null,"aft'),  # deliberately truncated payload, made up for this test
            (2, _payload("u", {"id": 1, "name": "A", "email": "a@x"}, {"id": 1, "name": " B ", "email": None}, 2))]
    changes = _changes(spark, recs)
    assert rows(cdc.apply_changes(changes)) == [(1, " B ", None, 2)]
    stored = cdc.merge_changes(changes)
    prefix = _changes(spark, recs[:3])
    replayed = cdc.merge_changes(prefix, stored)
    assert sorted(rows(cdc.synced(replayed))) == sorted(rows(cdc.synced(stored)))
    assert rows(cdc.rejected(spark.createDataFrame(recs, "log_pos long, payload string")), "log_pos") == [(5,)]


def test_accumulator_groups_null_keys_together(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 3.0), (None, None)] * 50, "user_id string, amount double")
    fields = [T.StructField("user_id", T.StringType())]
    got = sorted(rows(aggregate_with(df.repartition(3), ["user_id"], CountSumMean(), fields)), key=str)
    assert got == sorted([(None, 100, 150.0, 1.5), ("a", 50, 150.0, 3.0)], key=str)
