"""Property tests: generated inputs checked against plain-Python references."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamkit.functions.tokenize import clean_tokens, split_words
from streamkit.operators.scan import Running, running_aggregate

LINES = st.lists(st.text(alphabet=" ab\t 　Ké", max_size=10), min_size=1, max_size=40)


def classic_split(line: str) -> list[str]:
    """Reference: split at U+0020, drop trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    toks = line.split(" ")
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def java_trim_split(line: str) -> list[str]:
    """Reference: strip characters <= U+0020 from both ends, split at U+0020, drop empties."""
    i, j = 0, len(line)
    while i < j and ord(line[i]) <= 0x20:
        i += 1
    while j > i and ord(line[j - 1]) <= 0x20:
        j -= 1
    return [t for t in line[i:j].split(" ") if t]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenizers_match_references(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", split_words(F.col("line")).alias("a"), clean_tokens(F.col("line")).alias("b")).collect()
    for r in got:
        assert r.a == classic_split(lines[r.i]) and r.b == java_trim_split(lines[r.i])


ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(ROWS, st.integers(1, 9))
def test_split_scan_equals_one_pass(spark, rows, width):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, i long, v long")
    order = [F.col("t"), F.col("i")]
    got = running_aggregate(df, ["k"], order, [F.floor(F.col("t") / width)],
                            {"s": Running("sum", F.col("v")), "m": Running("max", F.col("v")),
                             "f": Running("first", F.col("v"))})
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "i", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     F.first("v").over(w).alias("f"))
    assert sorted(tuple(r) for r in got.select("k", "i", "s", "m", "f").collect()) == \
        sorted(tuple(r) for r in want.collect())


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(1, 6))
def test_totals_do_not_depend_on_partition_count(spark, rows, n):
    df = spark.createDataFrame(rows, "k string, t long, v long")
    a = df.groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"))
    b = df.repartition(n).groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
