"""Benchmark passages in documents against a scan of every window."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from streamkit.llm.decontamination import benchmark_passages

ITEM = " ".join(f"word{i}" for i in range(40))


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def best_window(text, item):
    a, b = shingles(text), Counter(shingles(item))
    n = sum(b.values())
    windows = [Counter(a[i:i + n]) for i in range(max(1, len(a) - n + 1))]
    return max(sum((w & b).values()) / sum((w | b).values()) for w in windows)


def test_finds_what_a_scan_of_all_windows_finds(spark, tables):
    base = tables("sf0.001")
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()}
    known = {i.item_id: set(shingles(i.text)) for i in items.collect()}
    texts = {i.item_id: i.text for i in items.collect()}
    want = set()
    for d in docs.collect():
        own = set(shingles(d.text))
        want |= {(d.doc_id, i) for i, s in known.items() if own & s and best_window(d.text, texts[i]) >= 0.8}
    assert want and got == want


def test_near_copies_and_odd_rows(spark):
    words = ITEM.split()
    near = " ".join(words[:-2] + ["other", "end"])
    far = " ".join(w if i % 8 else "new" for i, w in enumerate(words))
    docs = [(1, f"before, {ITEM.upper()}! after", 0), (2, f"before {near}", 0), (3, far, 0), (4, None, 0), (5, "", 0),
            (6, "short item", 0), (7, "a short item here", 0), (8, ITEM, 0), (8, ITEM, 0),
            (9, " ".join(["filler"] * 50_000) + " " + ITEM, 0), (10, " ".join(words[1:]), 0)]
    items = [(1, ITEM), (2, ITEM), (3, "short item"), (4, None), (5, ""), (6, "here")]
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r for r in found}
    assert len(found) == len(got)
    assert set(got) == {(d, i) for d in (1, 2, 8, 9, 10) for i in (1, 2)} | {(6, 3), (7, 3)}
    assert got[7, 3].word_start == 1 and got[7, 3].similarity == 1.0
    assert got[1, 1].word_start == 1 and got[1, 1].similarity == 1.0
    assert 0.8 <= got[2, 1].similarity < 1.0 and got[9, 1].word_start == 50_000


def test_edited_copies_near_the_limit_are_all_found(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.sample(words, rng.randint(30, 120))) for _ in range(40)]
    docs = []
    for i in range(600):
        copy = items[i % 40].split()
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = rng.sample(words, rng.randint(0, 1))
        docs.append(" ".join(rng.sample(words, 5) + copy + rng.sample(words, 5)))
    want = {(i, i % 40) for i, d in enumerate(docs) if best_window(d, items[i % 40]) >= 0.8}
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    near = sum(best_window(docs[i], items[k]) < 0.85 for i, k in want)
    assert got == want and near > 25


def test_one_word_over_and_over(spark):
    docs = spark.createDataFrame([(1, "again " * 20_000), (2, "again " * 390), (3, "again " * 200)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "again " * 400)], "item_id long, text string")
    begin = time.monotonic()
    assert sorted(r.doc_id for r in benchmark_passages(docs, items).collect()) == [1, 2]
    assert time.monotonic() - begin < 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert benchmark_passages(docs, items.limit(0)).count() == 0
