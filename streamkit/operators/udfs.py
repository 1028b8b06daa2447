"""User-function operators: rich per-task maps, mergeable user aggregates and row generators.

Python runs here only because the user's code is Python.  Rows travel in Arrow
batches (``mapInPandas`` / Arrow UDTFs), never one Python call per row through
the JVM boundary, and aggregates are combined per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package


class RichFunction:
    """A per-task user function with set-up and clean-up.

    ``open(task_index, num_tasks)`` runs once before the task's first batch,
    ``map(pdf)`` once per Arrow batch, ``close()`` once after the last batch (also
    when the task fails).  Subclasses override the three methods.  On a stream each
    micro-batch's tasks open and close again, and ``num_tasks`` is -1.
    """

    def open(self, task_index: int, num_tasks: int) -> None:
        pass

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf

    def close(self) -> None:
        pass


LIFECYCLE_FIELDS = [T.StructField("_kind", T.StringType()), T.StructField("_task", T.IntegerType()),
                    T.StructField("_num_tasks", T.IntegerType())]


def rich_map(df: DataFrame, fn_factory: Callable[[], RichFunction], out_schema: T.StructType) -> DataFrame:
    """Apply a ``RichFunction`` per task; data rows plus one ``open`` and one ``close`` record per task.

    The output has the data columns plus ``_kind`` (``data``, ``open``, ``close``),
    ``_task`` and ``_num_tasks``; ``lifecycle_records`` and ``data_records`` split it
    into the side output and the main output.
    """
    ship_package(df.sparkSession)
    # A stream's task count is decided per micro-batch; it is reported as -1 there.
    num_tasks = -1 if df.isStreaming else df.rdd.getNumPartitions()
    schema = T.StructType(list(out_schema.fields) + LIFECYCLE_FIELDS)
    data_cols = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx else 0
        fn = fn_factory()

        def marker(kind: str) -> pd.DataFrame:
            row = {c: [None] for c in data_cols}
            row.update({"_kind": [kind], "_task": [task], "_num_tasks": [num_tasks]})
            return pd.DataFrame(row)

        try:
            fn.open(task, num_tasks)
            yield marker("open")
            for pdf in batches:
                out = fn.map(pdf)
                yield out.assign(_kind="data", _task=task, _num_tasks=num_tasks)[data_cols + ["_kind", "_task", "_num_tasks"]]
        finally:
            fn.close()
        yield marker("close")

    return df.mapInPandas(run, schema)


def data_records(df: DataFrame) -> DataFrame:
    return df.where(F.col("_kind") == "data").drop("_kind", "_task", "_num_tasks")


def lifecycle_records(df: DataFrame) -> DataFrame:
    return df.where(F.col("_kind") != "data").select(F.col("_kind").alias("kind"), F.col("_task").alias("task"),
                                                      F.col("_num_tasks").alias("num_tasks"))


class Accumulator:
    """A mergeable user aggregate, written over pandas frames.

    ``state_schema`` lists the accumulator's columns.  ``add(rows, keys)`` turns raw
    rows into one accumulator row per key (rows may be any subset of a key's rows);
    ``merge(states, keys)`` combines accumulator rows of equal keys into one;
    ``result(states)`` maps accumulators to output columns.  ``add`` and ``merge``
    must not depend on how rows are split or in which order states are merged.
    """

    state_schema: T.StructType
    result_schema: T.StructType

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, states: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


def _keys_as_objects(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Null keys come back from pandas grouping as NaN (a float column when all are null);
    restore them as None so Arrow keeps the declared key types."""
    for k in keys:
        col = pdf[k]
        if col.isna().any():
            pdf[k] = col.astype(object).where(col.notna(), None)
    return pdf


def aggregate_with(df: DataFrame, keys: list[str], acc: Accumulator, key_fields: list[T.StructField]) -> DataFrame:
    """Run a user ``Accumulator`` per key as a two-phase aggregate.

    Phase 1 (``mapInPandas``, no shuffle): every Arrow batch is folded into one
    accumulator row per key.  Phase 2: accumulators are hash-partitioned by key and
    sorted, and each task merges one key's accumulators as they stream past, so a
    key's whole input never sits in one place: a hot key sends one small row per
    batch.  ``result`` then produces the output columns.
    """
    ship_package(df.sparkSession)
    state_schema = T.StructType(key_fields + list(acc.state_schema.fields))
    out_schema = T.StructType(key_fields + list(acc.result_schema.fields))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield _keys_as_objects(acc.add(pdf, keys)[[f.name for f in state_schema.fields]], keys)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        names = [f.name for f in out_schema.fields]
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            # Rows arrive sorted by key: all keys but the last are complete.
            k = pdf[keys]
            last = k.iloc[-1]
            # Equal to the last key, counting nulls as equal to nulls.
            same = (k == last.values) | (k.isna() & last.isna().values)
            is_last = same.all(axis=1)
            done = pdf[~is_last]
            # Merged at every batch, so the open key's carry stays at one row.
            carry = _keys_as_objects(acc.merge(pdf[is_last], keys)[[f.name for f in state_schema.fields]], keys)
            if len(done):
                yield _keys_as_objects(acc.result(acc.merge(done, keys))[names], keys)
        if carry is not None and len(carry):
            yield _keys_as_objects(acc.result(acc.merge(carry, keys))[names], keys)

    partials = df.mapInPandas(partial, state_schema)
    return (partials.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(final, out_schema))
