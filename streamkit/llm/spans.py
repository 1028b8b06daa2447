"""Spans found in texts, as a column ``array<struct<kind, start, end, ...>>``.

``start`` and ``end`` count code points; ``end`` is exclusive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def farthest_end(spans: Iterable[tuple[int, int]]) -> Callable[[int], int]:
    """Function that gives the largest end of all spans that start before a place (none: -1).

    It tells in one look-up whether any of many spans covers or overlaps another one.
    """
    spans = sorted(spans)
    starts, ends = [s for s, _ in spans], [-1, *accumulate((e for _, e in spans), max)]
    return lambda place: ends[bisect_left(starts, place)]


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column) -> Column:
    """Lowercase hex SHA-256 of the listed spans."""
    return F.sha2(listed(spans), 256)


def number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
