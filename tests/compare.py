"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)  # DuckDB's frames hold dates as timestamps
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_value(x, digits) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return _value(v, digits) if isinstance(v, float) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    records = pdf[columns].astype(object).itertuples(index=False, name=None)
    return Counter(tuple(_value(x, digits) for x in r) for r in records)


def _split(row) -> tuple[tuple, tuple]:
    key, nums = [], []
    for x in row:
        if isinstance(x, float):
            key.append("<float>")
            nums.append(x)
        else:
            key.append(x)
    return tuple(key), tuple(nums)


def _close_enough(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Rows equal except for floats that differ by rounding (summation order)."""
    ga: dict = {}
    gb: dict = {}
    for rows, groups in ((a, ga), (b, gb)):
        for row, n in rows.items():
            k, nums = _split(row)
            groups.setdefault(k, []).extend([nums] * n)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        xs, ys = sorted(ga[k]), sorted(gb[k])
        if len(xs) != len(ys):
            return False
        for x, y in zip(xs, ys):
            if any(not math.isclose(p, q, rel_tol=rel, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True


def same_rows(got: pd.DataFrame, want: pd.DataFrame, digits: int = 15) -> tuple[bool, str]:
    """True when both frames hold the same columns and the same multiset of rows
    (floats equal up to summation-order rounding)."""
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    for c in got.columns:
        # Whole numbers with nulls among them are floats in one of the frames only.
        if got[c].dtype == "float64" and str(want[c].dtype) == "Int64":
            want = want.assign(**{c: want[c].astype("float64")})
    a, b = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    if a == b or _close_enough(a, b):
        return True, ""
    only_a, only_b = a - b, b - a
    return False, (f"{len(got)} vs {len(want)} rows; only in result: {list(only_a.items())[:3]}; "
                   f"only in expected: {list(only_b.items())[:3]}")
