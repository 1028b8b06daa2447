"""Mixing sources: targets, evenness of the schedule, and limits on repeats."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamkit.llm import queries
from streamkit.llm.mixing import mix


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("text_hash", F.xxhash64("doc_id"))
    taken, slots = mix(docs, F.col("source_no") % 3 + 1, **options)
    return taken.collect(), slots.orderBy("slot").collect()


def filled(sizes, weights, limit=3):
    """Targets by handing out what full sources leave, round after round."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        given = {s: min(left * weights[s] / total, limit * sizes[s] - target[s]) for s in open_}
        for s, x in given.items():
            target[s] += x
        left -= sum(given.values())
        open_ = {s for s in open_ if target[s] < limit * sizes[s] - 1e-9}
    return target


def test_whole_tables_reach_their_targets(spark, tables):
    rows = queries.source_mix(spark, tables("sf0.01")).collect()
    sources = {r.doc_id: r.source for r in spark.read.parquet(tables("sf0.01") + "/documents.parquet").collect()}
    by_source = defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by_source[sources[r.doc_id]].append(r)
    names = sorted(by_source)
    sizes = {s: sum(r.size for r in by_source[s]) for s in names}
    want = filled(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    assert len(rows) == len(sources)
    for s in names:
        assert {r.source_size for r in by_source[s]} == {sizes[s]}
        assert by_source[s][0].target == pytest.approx(want[s])
        assert sum(r.taken for r in by_source[s]) == pytest.approx(want[s], abs=1)
    again = queries.source_mix(spark, tables("sf0.01")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_small_sources_are_full_and_the_rest_is_shared(spark):
    rows = [(i, "a", 1000) for i in range(50)] + [(100, "b", 10), (101, None, 5000), (102, None, 0), (103, "c", 0), (103, "c", 0)]
    taken, slots = mixed(spark, rows, block_words=64)
    total = defaultdict(int)
    for r in taken:
        total[r.source] += r.taken
    assert len(taken) == len(rows) and total["b"] == 30 and total["c"] == 0
    assert total["a"] + total["b"] + total[None] == pytest.approx(55_010, abs=2)
    # Every stretch of the schedule is close to the whole in its shares.
    share = total["a"] / 55_010
    for begin in range(0, 800, 100):
        part = [s.source_no == 0 for s in slots[begin:begin + 100]]
        assert abs(sum(part) / len(part) - share) < 0.05


def test_empty_table_and_empty_documents(spark):
    assert mixed(spark, [])[0] == []
    assert [r.taken for r in mixed(spark, [(1, "a", 0)])[0]] == [0]


def test_no_slot_is_filled_twice(spark):
    rows = [(i, f"s{i % 7}", n) for i, n in enumerate([100, 90, 5000, 10, 30_000, 1, 700])]
    _, slots = mixed(spark, rows)
    assert [s.slot for s in slots] == sorted({s.slot for s in slots}) and {s.source_no for s in slots} == set(range(7))
    assert mixed(spark, [(1, "a", 100), (2, "b", 100)])[1][1].slot == 1
