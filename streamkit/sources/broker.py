"""Message-broker records: topic, partition, offset, key, value, append time.

A broker topic is read with Spark's Kafka source on a cluster
(``kafka_read_options``); landed copies of topics in files have the same columns.
Either way the operators below see one row per delivered record, where a record
is identified by ``(topic, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def kafka_read_options(servers: str, topics: list[str], start: str | dict = "earliest") -> dict:
    """Options for ``spark.readStream.format("kafka")``.

    ``start`` is ``earliest``, ``latest`` or a map ``{partition: offset}``; the map is
    applied to every listed topic.  Resuming from committed offsets is the query's
    checkpoint, which Spark prefers over ``startingOffsets`` on restart.
    """
    if isinstance(start, dict):
        spec = {t: {str(p): int(o) for p, o in start.items()} for t in topics}
        start_opt = json.dumps(spec)
    else:
        start_opt = start
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": start_opt}


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Spark's Kafka source columns to the record columns used here (values as strings)."""
    return df.select(F.col("topic"), F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"), F.col("timestamp").alias("broker_ts"))


def read_kafka(spark: SparkSession, servers: str, topics: list[str], start: str | dict = "earliest") -> DataFrame:
    """A live topic as a stream of records (needs the Kafka connector on the classpath)."""
    opts = kafka_read_options(servers, topics, start)
    return from_kafka_frame(spark.readStream.format("kafka").options(**opts).load())


def records_of(df: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the given topics, each landed copy counted once (batch)."""
    return df.where(F.col("topic").isin(*topics)).dropDuplicates(POSITION)


def from_offsets(df: DataFrame, topic: str, start: str | dict = "earliest") -> DataFrame:
    """Records of ``topic`` at or after ``start``.

    ``earliest``: all records; ``latest``: none of the existing ones; a map
    ``{partition: offset}``: offsets at or above the given one in listed partitions,
    nothing from unlisted partitions.
    """
    recs = df.where(F.col("topic") == topic)
    if start == "earliest":
        pass
    elif start == "latest":
        recs = recs.where(F.lit(False))
    elif isinstance(start, dict):
        if not start:
            recs = recs.where(F.lit(False))
        else:
            cond = None
            for p, o in start.items():
                c = (F.col("kafka_partition") == int(p)) & (F.col("kafka_offset") >= int(o))
                cond = c if cond is None else cond | c
            recs = recs.where(cond)
    else:
        raise ValueError(f"unknown start {start!r}")
    return recs.dropDuplicates(POSITION)
