"""Running (rolling) aggregates that stay parallel when one key holds a large share of rows.

A plain ``agg().over(Window.partitionBy(key).orderBy(...))`` puts every row of a key
in one task, so a key with a third of the data makes one task do a third of the job.
The scan here is split in two levels instead:

1. Rows are cut into ``(key, bucket)`` groups, where the bucket expressions are coarse
   and never decrease along the order (a time bucket, a sequence range, a file and
   line range).  Each group is scanned on its own, in parallel.
2. Each group's total is folded over the earlier groups of the same key (a tiny
   frame: one row per bucket) and joined back as a carry.

The result equals the one-pass scan for any associative operation: sum, count,
min and max (also over structs, which gives arg-min and arg-max with tie breaks),
the first value in order and the last non-null value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest number of one key's rows that a single task scans in order.  Above it the
# key is split into (key, bucket) groups.
SPLIT_ABOVE_ROWS = 4_000_000


def largest_group(df: DataFrame, keys: list[str]) -> int:
    """Row count of the largest key group (a partial aggregate over the key columns only)."""
    top = df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return int(top or 0)


def split_needed(df: DataFrame, keys: list[str], split_above: int | None = SPLIT_ABOVE_ROWS) -> bool:
    """Whether some key holds more rows than one task should scan in order.

    ``None`` always splits.  The check reads only the key columns, so it costs a small
    fraction of the job it guards.
    """
    return split_above is None or largest_group(df, keys) > split_above


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``op`` over the expression ``expr``.

    ``op`` is one of ``sum``, ``count``, ``min``, ``max``, ``first`` (value at the
    first row of the key's order) and ``last_non_null``.
    """

    op: str
    expr: Column


def _local(op: str, expr: Column, w) -> Column:
    if op == "sum":
        return F.sum(expr).over(w)
    if op == "count":
        return F.count(expr).over(w)
    if op == "min":
        return F.min(expr).over(w)
    if op == "max":
        return F.max(expr).over(w)
    if op == "first":
        return F.first(expr).over(w)
    if op == "last_non_null":
        return F.last(expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown running op {op!r}")


def _total(op: str, expr: Column, order_struct: Column) -> Column:
    if op == "sum":
        return F.sum(expr)
    if op == "count":
        return F.count(expr)
    if op == "min":
        return F.min(expr)
    if op == "max":
        return F.max(expr)
    if op == "first":
        return F.min_by(expr, order_struct)
    if op == "last_non_null":
        return F.max_by(expr, F.when(expr.isNotNull(), order_struct))
    raise ValueError(f"unknown running op {op!r}")


def _carry(op: str, tot: Column, w) -> Column:
    if op in ("sum", "count"):
        return F.sum(tot).over(w)
    if op == "min":
        return F.min(tot).over(w)
    if op == "max":
        return F.max(tot).over(w)
    if op == "first":
        return F.first(tot).over(w)
    if op == "last_non_null":
        return F.last(tot, ignorenulls=True).over(w)
    raise ValueError(op)


def _combine(op: str, carry: Column, local: Column, has_carry: Column) -> Column:
    if op == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if op == "count":
        return F.coalesce(carry, F.lit(0)).cast("bigint") + local
    if op == "min":
        return F.least(carry, local)
    if op == "max":
        return F.greatest(carry, local)
    if op == "first":
        return F.when(has_carry, carry).otherwise(local)
    if op == "last_non_null":
        return F.coalesce(local, carry)
    raise ValueError(op)


def _with_buckets(df: DataFrame, buckets: list[Column | str], prefix: str) -> tuple[DataFrame, list[str], list[str]]:
    """Bucket columns by name; expressions are added as new columns (returned for dropping)."""
    names, added = [], {}
    for i, b in enumerate(buckets):
        if isinstance(b, str):
            names.append(b)
        else:
            names.append(f"{prefix}{i}")
            added[f"{prefix}{i}"] = b
    return (df.withColumns(added) if added else df), names, list(added)


def _key_match(cols: list[str], right_prefix: str) -> list[Column]:
    """Equality in which nulls match, so rows with a null key or order value find their carry."""
    return [F.col(c).eqNullSafe(F.col(f"{right_prefix}{c}")) for c in cols]


def running_aggregate(df: DataFrame, keys: list[str], order: list[Column], buckets: list[Column | str],
                      aggs: dict[str, Running], peers: bool = False) -> DataFrame:
    """Add one column per entry of ``aggs`` holding the aggregate up to and including each row.

    ``keys`` partition the scan; ``order`` is the total order within a key (ascending,
    ties broken by the caller); ``buckets`` (expressions, or names of existing columns)
    never decrease along ``order`` and split a key's rows into independently scanned
    groups.  With ``peers`` rows equal in ``order`` all see each other (a range frame),
    so the result does not depend on how ties are ordered.  Null keys form a key of their
    own and null order values come first, whether or not keys are split.
    """
    if not buckets:
        # No key is large enough to split: one ordered scan per key.
        w = Window.partitionBy(*keys).orderBy(*order)
        w = (w.rangeBetween if peers else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({n: _local(a.op, a.expr, w) for n, a in aggs.items()})
    d, bcols, added = _with_buckets(df, buckets, "_bk")
    part = keys + bcols
    w_in = Window.partitionBy(*part).orderBy(*order)
    w_in = (w_in.rangeBetween if peers else w_in.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])

    names = list(aggs)
    local = d.withColumns({f"_loc_{n}": _local(a.op, a.expr, w_in) for n, a in aggs.items()})
    totals = d.groupBy(*part).agg(*[_total(a.op, a.expr, order_struct).alias(f"_tot_{n}")
                                    for n, a in aggs.items()])
    w_c = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*[F.col(c).alias(f"_r{c}") for c in part],
                          F.count(F.lit(1)).over(w_c).alias("_n_before"),
                          *[_carry(aggs[n].op, F.col(f"_tot_{n}"), w_c).alias(f"_car_{n}") for n in names])
    joined = local.join(carry, _key_match(part, "_r"), "inner").drop(*[f"_r{c}" for c in part])
    has_carry = F.col("_n_before") > 0
    out = joined.withColumns({n: _combine(aggs[n].op, F.col(f"_car_{n}"), F.col(f"_loc_{n}"), has_carry)
                              for n in names})
    drop = added + ["_n_before"] + [f"_loc_{n}" for n in names] + [f"_car_{n}" for n in names]
    return out.drop(*drop)


def horizon_buckets(df: DataFrame, ts_us: Column, bucket_us: int, horizon_us: int,
                    bucket_name: str = "_hb", context_name: str = "_ctx") -> DataFrame:
    """Cut rows into time buckets and copy each bucket's last ``horizon_us`` into the next.

    Operators that look back at most ``horizon_us`` from a row (a lag limited by a
    time bound, a trailing range frame) can then run per ``(key, bucket)`` instead of
    per key, and keep only rows with ``context == false``.  Every row is seen by
    exactly one bucket as its own and by at most one more as context.
    """
    if horizon_us > bucket_us:
        raise ValueError("bucket width must be at least the look-back horizon")
    b = F.floor(ts_us / F.lit(bucket_us)).cast("bigint")
    next_start = (b + 1) * F.lit(bucket_us)
    own = F.struct(b.alias("b"), F.lit(False).alias("c"))
    nxt = F.struct((b + 1).alias("b"), F.lit(True).alias("c"))
    arr = F.when(ts_us >= next_start - F.lit(horizon_us), F.array(own, nxt)).otherwise(F.array(own))
    return (df.withColumn("_hbc", F.explode(arr))
            .withColumn(bucket_name, F.col("_hbc.b")).withColumn(context_name, F.col("_hbc.c"))
            .drop("_hbc"))


def previous_value(df: DataFrame, keys: list[str], order: list[Column], buckets: list[Column | str], value: Column,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null for the first row).

    Within a (key, bucket) group it is a plain lag; the first row of a group takes the
    last value of the key's nearest earlier group, found on the per-group table (one
    row per group).  Exact for any bucket width, so groups can stay small however
    many rows one key holds.
    """
    if not buckets:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order)))
    d, bcols, added = _with_buckets(df, buckets, "_pb")
    d = d.withColumn("_pv", F.struct(value.alias("v")))
    part = keys + bcols
    local = d.withColumn("_plag", F.lag("_pv").over(Window.partitionBy(*part).orderBy(*order)))
    last = d.groupBy(*part).agg(F.max_by("_pv", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))
                                .alias("_plast"))
    w = Window.partitionBy(*keys).orderBy(*bcols)
    carry = last.select(*[F.col(c).alias(f"_pr{c}") for c in part], F.lag("_plast").over(w).alias("_pprev"))
    j = local.join(carry, _key_match(part, "_pr"), "inner")
    return j.withColumn(out, F.coalesce(F.col("_plag"), F.col("_pprev"))["v"]) \
        .drop(*added, "_pv", "_plag", "_pprev", *[f"_pr{c}" for c in part])
