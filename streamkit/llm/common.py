"""Pieces shared by the corpus operators: word counts, materialised tables, size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Largest table, in rows, that a join may copy to every task.  Tables checked against
# it hold a few numbers per row, so the copy stays in the tens of megabytes.
BROADCAST_ROWS = 300_000


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps read the files, so an expensive input is computed once and lost
    executors cost no more than a re-read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast when it has at most ``max_rows`` rows.

    Meant for tables already written by ``keep``: the count then reads file footers.
    Larger tables take part in an ordinary shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
