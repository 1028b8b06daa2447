"""User-written sinks: a Python Data Source writer receives each task's records plus
the sink's configured properties.

``RecordSink`` is the extension point: subclass it with ``open``/``write``/``close``
(an alert sender, a cache writer, a log writer).  Spark calls the writer once per
task with that task's rows; commit and abort messages come back to the driver.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class RecordSink:
    """One task's sink instance; ``props`` are the configured properties.

    A task calls ``open``, ``write`` for each row and then ``close``, which returns the name of
    what it wrote; a task that fails calls ``discard`` instead.  When all tasks have succeeded
    ``publish`` runs once, with one name per task, whatever attempts were made before.
    """

    def __init__(self, props: dict):
        self.props = props

    def open(self, task_id: int) -> None:
        pass

    def write(self, row) -> None:
        raise NotImplementedError

    def close(self) -> str:
        return ""

    def discard(self) -> None:
        pass

    def publish(self, names: list[str]) -> None:
        pass


class LogFileSink(RecordSink):
    """Writes records as JSON lines into ``props['path']``, one file per task.

    Files stay hidden (their names begin with a dot) until the whole write has succeeded, so
    a failed or repeated task adds nothing.  The path must be a folder mounted on every
    worker (Python file APIs)."""

    def open(self, task_id: int) -> None:
        os.makedirs(self.props["path"], exist_ok=True)
        self.name = f"part-{task_id:05d}-{uuid.uuid4().hex[:8]}.jsonl"
        self.fh = open(self._hidden(self.name), "x", encoding="utf-8")
        self.tag = self.props.get("tag", "")

    def _hidden(self, name: str) -> str:
        return os.path.join(self.props["path"], "." + name)

    def write(self, row) -> None:
        rec = row.asDict()
        if self.tag:
            rec["_sink"] = self.tag
        self.fh.write(json.dumps(rec, default=str, ensure_ascii=False) + "\n")

    def close(self) -> str:
        self.fh.close()
        return self.name

    def discard(self) -> None:
        self.fh.close()
        os.remove(self._hidden(self.name))

    def publish(self, names: list[str]) -> None:
        for name in names:
            os.replace(self._hidden(name), os.path.join(self.props["path"], name))


SINK_CLASSES = {"log_file": LogFileSink}


@dataclass
class _Written(WriterCommitMessage):
    name: str


class _Writer(DataSourceWriter):
    def __init__(self, options: dict):
        self.options = dict(options)

    def _sink(self) -> RecordSink:
        return SINK_CLASSES[self.options.get("sink", "log_file")](self.options)

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        sink = self._sink()
        sink.open(ctx.partitionId() if ctx else 0)
        try:
            for row in iterator:
                sink.write(row)
        except BaseException:
            sink.discard()
            raise
        return _Written(sink.close())

    def commit(self, messages) -> None:
        self._sink().publish([m.name for m in messages if m is not None])


class RecordSinkSource(DataSource):
    """``df.write.format("record_sink").option("sink", "log_file").option(...).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return "record_sink"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    from ..session import ship_package

    ship_package(spark)
    spark.dataSource.register(RecordSinkSource)


def write_to_sink(df: DataFrame, sink: str, props: dict) -> None:
    """Hand every row of ``df`` and the properties to the named user sink."""
    register(df.sparkSession)
    w = df.write.format("record_sink").option("sink", sink)
    for k, v in props.items():
        w = w.option(k, str(v))
    w.mode("append").save()
