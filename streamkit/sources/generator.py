"""Generated inputs: a record per index, for a given count, as a table or a rate-limited stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate(spark: SparkSession, count: int, record: Callable[[Column], Column], name: str = "value",
             partitions: int | None = None) -> DataFrame:
    """Rows ``index`` 0..count-1 and ``record(index)``, generated in parallel by Spark."""
    idx = spark.range(0, count, 1, partitions) if partitions else spark.range(0, count)
    return idx.select(F.col("id").alias("index"), record(F.col("id")).alias(name))


def generate_stream(spark: SparkSession, count: int, rows_per_second: int, record: Callable[[Column], Column],
                    name: str = "value") -> DataFrame:
    """The same records arriving at ``rows_per_second``; indexes at or beyond ``count`` are dropped."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < count).select(F.col("value").alias("index"),
                                                     record(F.col("value")).alias(name))
