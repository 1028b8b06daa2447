"""Repeated lines: whole tables against SQL, and odd rows against a plain loop."""

from __future__ import annotations

import hashlib
import random

import pytest

from streamkit.llm import line_dedup, queries
from tests.compare import same_rows
from tests.conftest import duck

BLANK = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, min_chars=10):
    """Texts without repeated lines, found by a loop over all lines."""
    place = lambda d: (d is None, d or 0)
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(BLANK).translate(UPPER)
            first[key] = min(first.get(key, (2, 0)), place(doc))
    kept = lambda doc, line: len(k := line.strip(BLANK).translate(UPPER)) < min_chars or first[k] == place(doc)
    return sorted(((doc, "\n".join(line for line in (text or "").split("\n") if kept(doc, line)))
                   for doc, text in rows), key=repr)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS bitmap", "3 AS kept")
    return sorted(((r.doc.doc_id, r.kept) for r in line_dedup.without_repeated_lines(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_equal_their_sql(spark, tables, folder):
    got = queries.deduplicated_lines(spark, tables(folder)).toPandas()
    same, why = same_rows(got, duck(tables(folder)).sql(line_dedup.LINE_DEDUP_SQL).df())
    assert same, why
    assert got["n_dropped"].sum() > 0


def test_odd_rows(spark):
    shared = "Shared line that many texts hold"
    rows = [(5, shared), (2, f"\t{shared.upper()} \nonly here\nonly here"), (2, f"{shared}\n{shared}\nother text"),
            (7, None), (8, ""), (9, "\n\n"), (None, f"{shared}\nnull id, one line"), (None, "null id, one line"),
            (3, "ÄÖÜ lines in CAPITALS"), (4, "äöü lines in capitals"), (6, "ÄÖÜ LINES in capitals\nshort"), (10, "short"),
            (11, shared), (11, shared)]
    assert found(spark, rows) == expected(rows)


def test_long_texts_and_frequent_lines(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(f"line number {int(rng.paretovariate(0.4)) % 5000}" for _ in range(n)))
            for i, n in enumerate([40_000, 1, 300, 2, 9_000] + [20] * 200)]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_checksums_are_of_the_kept_text(spark, tables):
    got = {r.doc_id: r.kept_sha256 for r in queries.deduplicated_lines(spark, tables("odd")).collect()}
    texts = [tuple(r) for r in spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").collect()]
    assert {hashlib.sha256(kept.encode()).hexdigest() for _, kept in expected(texts)} == set(got.values())
