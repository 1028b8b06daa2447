"""Broker-topic output: rows encoded as keyed JSON messages, and the Kafka writer options.

Spark's Kafka sink delivers at least once, so every message carries a stable key
(and the same value) on a replay; consumers de-duplicate on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_messages(df: DataFrame, topic: str, key: Column, fields: dict[str, Column]) -> DataFrame:
    """One message per row: ``topic``, ``key`` and ``value`` as UTF-8 bytes of a JSON object."""
    value = F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return df.select(F.lit(topic).alias("topic"), F.encode(key.cast("string"), "UTF-8").alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def write_kafka(messages: DataFrame, servers: str, checkpoint: str | None = None):
    """Send encoded messages to the broker (batch write, or a started stream when streaming)."""
    opts = {"kafka.bootstrap.servers": servers}
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").options(**opts).save()
    return None
