"""A user's own running fold per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ..session import ship_package


def running_fold(df: DataFrame, keys: list[str], order: list[str], first: Callable[[dict], Any],
                 fold: Callable[[Any, dict], Any], out: str, out_type: str) -> DataFrame:
    """Add ``out``: the result of folding each key's rows one after another, up to the row.

    ``first(row)`` gives the result at a key's first row and ``fold(result, row)`` each
    following one; ``row`` is a dict of all columns.  Rows are taken in ascending ``order``,
    nulls first, and null keys form a key of their own.  A fold need not be associative, so
    one key's rows pass through one task, but only the latest result is held in memory.
    """
    ship_package(df.sparkSession)
    columns, kind = df.columns, to_arrow_type(DataType.fromDDL(out_type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, result = None, None
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                current = tuple(row[k] for k in keys)
                result = fold(result, row) if current == key else first(row)
                key = current
                results.append(result)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(results, kind)], names=[*columns, out])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, f"{fields}, `{out}` {out_type}")


def running_merge(df: DataFrame, keys: list[str], order: list[str], value: Callable[[dict], Any],
                  merge: Callable[[Any, Any], Any], out: str, out_type: str, bucket: Column) -> DataFrame:
    """``running_fold`` for an associative ``merge``, with one key's rows spread over tasks.

    ``value(row)`` is merged into the results of the rows before it.  ``bucket`` cuts each
    key's rows into stretches; it must not fall when ``order`` rises, and null comes first.
    Stretches are folded in parallel, and what all earlier ones add up to is merged in front.
    """
    pair = f"struct<n: bigint, v: {out_type}>"
    inside = running_fold(df.withColumn("_stretch", bucket), [*keys, "_stretch"], order, lambda row: {"n": 1, "v": value(row)},
                          lambda so_far, row: {"n": so_far["n"] + 1, "v": merge(so_far["v"], value(row))}, "_inside", pair)
    # One row per stretch from here on.
    totals = inside.groupBy(*keys, "_stretch").agg(F.max_by("_inside.v", "_inside.n").alias("_total"))
    added = running_fold(totals, keys, ["_stretch"], lambda row: {"n": 1, "v": row["_total"]},
                         lambda so_far, row: {"n": so_far["n"] + 1, "v": merge(so_far["v"], row["_total"])}, "_added", pair)
    before = added.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate([*keys, "_stretch"])],
                          F.lag("_added.v").over(Window.partitionBy(*keys).orderBy("_added.n")).alias("_before"),
                          (F.col("_added.n") > 1).alias("_follows"))
    same = [inside[k].eqNullSafe(before[f"_k{i}"]) for i, k in enumerate([*keys, "_stretch"])]
    kind, names = to_arrow_type(DataType.fromDDL(out_type)), [*df.columns, out]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, within, earlier, follows = batch.columns
            results = [merge(b, w) if f else w for b, w, f in zip(earlier.to_pylist(), within.to_pylist(), follows.to_pylist())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(results, kind)], names=names)

    fields = ", ".join(f"`{name}` {kind_}" for name, kind_ in df.dtypes)
    return inside.join(before, same).select(*[inside[c] for c in df.columns], F.col("_inside.v").alias("_within"), "_before", "_follows") \
        .mapInArrow(join, f"{fields}, `{out}` {out_type}")
