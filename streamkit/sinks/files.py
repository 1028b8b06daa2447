"""File sinks: labelled text lines, Parquet outputs and fan-out to several sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import labelled


def write_labelled_text(df: DataFrame, value_col: str, path: str, label: str = "out") -> None:
    """Write each record as one text line ``label> value`` (the file form of printing a stream)."""
    df.select(labelled(label, F.col(value_col)).alias("value")).write.mode("errorifexists") \
        .option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def fan_out(df: DataFrame, sinks: dict[str, str], storage_level: str = "DISK_ONLY") -> None:
    """Write every row of ``df`` to each sink folder, computing ``df`` once.

    The input is persisted for the duration of the writes (to disk by default, so
    it survives memory pressure); each sink then reads the persisted partitions.
    A lost executor's blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel

    cached = df.persist(getattr(StorageLevel, storage_level))
    try:
        for _name, path in sinks.items():
            cached.write.mode("errorifexists").parquet(path)
    finally:
        cached.unpersist()


def write_routes(df: DataFrame, tag_col: str, sinks: dict[str, str]) -> None:
    """Tagged rows to their sinks in one pass: the output is partitioned by tag,
    each tag's folder being that sink (``<path>/<tag_col>=<tag>``)."""
    paths = set(sinks.values())
    if len(paths) == 1:
        df.where(F.col(tag_col).isin(*sinks)).write.mode("errorifexists").partitionBy(tag_col).parquet(paths.pop())
        return
    cached = df.persist()
    try:
        for tag, path in sinks.items():
            cached.where(F.col(tag_col) == tag).write.mode("errorifexists").parquet(path)
    finally:
        cached.unpersist()
