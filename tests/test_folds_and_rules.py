"""A user's own folds, many rules at once, and inputs that once made jobs fail."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from streamkit.operators.fold import running_fold, running_merge
from streamkit.plans import delivered
from streamkit.sources.text_files import read_numbered_lines


@pytest.mark.parametrize("kind, one", [("int", 1), ("double", 1.5), ("array<int>", [1]), ("struct<n: bigint>", {"n": 1}), ("string", "x")])
def test_folds_of_every_type(spark, kind, one):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, t int")
    got = running_fold(rows, ["k"], ["t"], lambda row: one, lambda so_far, row: None, "out", kind)
    assert got.where("out IS NULL").count() == 1 and dict(got.dtypes)["out"] == kind.replace(": ", ":")


def test_merge_of_a_busy_key_equals_its_fold(spark):
    rng = random.Random(6)
    rows = spark.createDataFrame([(rng.choice(["hot"] * 9 + ["b", None]), t, rng.choice("abc")) for t in range(800)], "k string, t int, v string")
    # Joining words is associative but not commutative, so a wrong order shows.
    value, merge = lambda row: row["v"], lambda a, b: (a + b)[-12:]
    serial = running_fold(rows, ["k"], ["t"], value, lambda so_far, row: merge(so_far, row["v"]), "out", "string")
    spread = running_merge(rows, ["k"], ["t"], value, merge, "out", "string", F.floor(F.col("t") / 50))
    assert spread.columns == serial.columns
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, serial.collect()))


def test_an_empty_topic_has_no_analysis(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, broker_ts timestamp"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "broker_messages.parquet"))
    assert delivered.order_analysis(spark, str(tmp_path)).count() == 0


def test_any_file_name_can_be_read(spark, tmp_path):
    names = ["notes #1.txt", "50%.txt", "a%20b.txt", "what?.txt", "ünï.txt"]
    for name in names:
        (tmp_path / name).write_text(f"{name}\nend")
    got = read_numbered_lines(spark, str(tmp_path)).where("line_no = 1").collect()
    assert sorted(r.line for r in got) == sorted(names)
    assert all(r.file_path.endswith(r.line) for r in got)
