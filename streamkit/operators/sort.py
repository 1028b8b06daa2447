"""Total order with a dense position number, without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_sort_with_position(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Sort all rows by ``order`` and number them 0..N-1 in that order.

    The sort is range-partitioned, so partition ``p`` holds only keys below those of
    ``p + 1``.  Each row's position is its partition's offset (the row counts of the
    earlier partitions, a table with one row per partition) plus its index within
    the partition.  The sorted rows are checkpointed first, so the counts and the
    final numbering read the same materialised partitions.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_lidx", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * F.lit(1 << 33)))
    # Materialise to the shared checkpoint folder: cuts lineage and fixes the placement.
    from ..session import checkpoint_root
    checkpoint_root(spark)
    stable = tagged.checkpoint(eager=True)
    counts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so safe to copy to every task.
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    out = stable.join(F.broadcast(offsets), "_pid").withColumn(pos, F.col("_off") + F.col("_lidx"))
    return out.drop("_pid", "_lidx", "_off")
