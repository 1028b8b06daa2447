"""A user-written streaming connector on the Python Data Source API.

``indexed_records`` emits records ``index -> prefix + index`` for indexes 0..count-1,
read by ``parallelism`` readers that each own a slice of a micro-batch's range (the
parallel form counts from each slice's own start).  Offsets are plain indexes, so a
batch can be replayed exactly after a failure, and a restarted query continues from
its checkpoint with nothing read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class _Slice(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


class IndexedRecordsStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.count = int(options.get("count", "100"))
        self.parallelism = int(options.get("parallelism", "1"))
        self.prefix = options.get("prefix", "")

    def initialOffset(self) -> dict:
        return {"index": 0}

    def latestOffset(self) -> dict:
        return {"index": self.count}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["index"], end["index"]
        step = max(1, -(-(hi - lo) // self.parallelism))
        return [_Slice(s, min(hi, s + step)) for s in range(lo, hi, step)]

    def read(self, partition: _Slice):
        for i in range(partition.start, partition.end):
            yield (i, f"{self.prefix}{i}")

    def commit(self, end: dict) -> None:
        pass


class IndexedRecordsSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "indexed_records"

    def schema(self) -> str:
        return "index bigint, value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return IndexedRecordsStreamReader(self.options)


def read_indexed_records(spark: SparkSession, count: int, prefix: str = "", parallelism: int = 1) -> DataFrame:
    from ..session import ship_package

    ship_package(spark)
    spark.dataSource.register(IndexedRecordsSource)
    return (spark.readStream.format("indexed_records").option("count", count).option("prefix", prefix)
            .option("parallelism", parallelism).load())
