"""Text files as line records: ``(file_path, line_no, line)``.

Spark's built-in text source yields lines but not their position in the file.
``read_numbered_lines`` cuts files into byte ranges, counts line feeds per range,
and reads the ranges in parallel with exact line numbers.  ``line_files`` is a
simpler Python Data Source that reads each file as one input partition, streaming
it line by line.  Lines end at LF only; a CR, tab or other white space is part of
the line, and an empty last line before the final LF survives.

For streaming, ``new_files_stream`` lists arriving files once each (recorded in the
query's checkpoint), and ``streaming.jobs.start_line_files`` numbers their lines.
"""

from __future__ import annotations

import io
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINE_SCHEMA = "file_path string, line_no bigint, line string"
_BATCH = 8192


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class LineFilesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.strip_prefix = options.get("strip_prefix", "")
        self.glob = options.get("glob", "")

    def partitions(self):
        base = self.path[len("file:"):] if self.path.startswith("file:") else self.path
        files = []
        for dirpath, dirnames, filenames in os.walk(base):
            dirnames[:] = sorted(d for d in dirnames if not d.startswith(("_", ".")))
            for f in sorted(filenames):
                if f.startswith(("_", ".")) or (self.glob and not _match(f, self.glob)):
                    continue
                files.append(os.path.join(dirpath, f))
        return [_FilePartition(p) for p in files]

    def read(self, partition: _FilePartition):
        import pyarrow as pa

        shown = partition.path
        if self.strip_prefix and shown.startswith(self.strip_prefix):
            shown = shown[len(self.strip_prefix):]
        paths, nums, lines = [], [], []
        with open(partition.path, "rb") as fh:
            for i, raw in enumerate(fh, start=1):
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                paths.append(shown)
                nums.append(i)
                lines.append(raw.decode("utf-8"))
                if len(lines) >= _BATCH:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(paths, pa.string()), pa.array(nums, pa.int64()), pa.array(lines, pa.string())],
                        names=["file_path", "line_no", "line"])
                    paths, nums, lines = [], [], []
        if lines:
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(nums, pa.int64()), pa.array(lines, pa.string())],
                names=["file_path", "line_no", "line"])


def _match(name: str, glob: str) -> bool:
    import fnmatch

    return fnmatch.fnmatch(name, glob)


class LineFilesSource(DataSource):
    """``spark.read.format("line_files").option("path", folder)``: numbered lines of every file."""

    @classmethod
    def name(cls) -> str:
        return "line_files"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return LineFilesReader(self.options)


def register(spark: SparkSession) -> None:
    from ..session import ship_package

    ship_package(spark)
    spark.dataSource.register(LineFilesSource)


def read_line_files(spark: SparkSession, folder: str, strip_prefix: str = "") -> DataFrame:
    """Every file under ``folder`` as numbered lines; ``strip_prefix`` is cut from reported paths."""
    register(spark)
    return (spark.read.format("line_files").option("path", folder)
            .option("strip_prefix", strip_prefix).load())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` (no positions), with Spark's splittable text source.

    Lines end at LF only.  Use this when line order does not matter (word totals):
    large files are split over several tasks.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .withColumnRenamed("value", "line"))


DEFAULT_CHUNK_BYTES = 64 << 20


def _open_file(path: str):
    """Open a path as Spark reports it, with any characters in its name, on any store that pyarrow reaches."""
    from urllib.parse import quote

    from pyarrow import fs

    from ..session import is_local_fs, local_path

    if is_local_fs(path):
        return open(local_path(path), "rb")
    store, plain = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(store.open_input_file(plain))


def _count_newlines(batches):
    import pandas as pd

    for pdf in batches:
        counts = []
        for path, start, end in zip(pdf["path"], pdf["start"], pdf["end"]):
            n, pos = 0, int(start)
            with _open_file(path) as fh:
                fh.seek(pos)
                while pos < end:
                    buf = fh.read(min(1 << 20, int(end) - pos))
                    if not buf:
                        break
                    n += buf.count(b"\n")
                    pos += len(buf)
            counts.append(n)
        yield pd.DataFrame({"path": pdf["path"], "chunk": pdf["chunk"], "newlines": counts})


def _read_chunk_lines(batches):
    import pandas as pd

    for pdf in batches:
        for path, start, end, before in zip(pdf["path"], pdf["start"], pdf["end"], pdf["newlines_before"]):
            start, end = int(start), int(end)
            number = int(before) + 1
            paths, nums, lines = [], [], []
            with _open_file(path) as fh:
                if start > 0:
                    fh.seek(start - 1)
                    if fh.read(1) != b"\n":
                        # The chunk starts inside a line owned by the previous chunk.
                        if not fh.readline().endswith(b"\n"):
                            continue
                        number += 1
                else:
                    fh.seek(0)
                while fh.tell() < end:
                    raw = fh.readline()
                    if not raw:
                        break
                    paths.append(path)
                    nums.append(number)
                    lines.append((raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8"))
                    number += 1
                    if len(lines) >= _BATCH:
                        yield pd.DataFrame({"path": paths, "line_no": nums, "line": lines})
                        paths, nums, lines = [], [], []
            if lines:
                yield pd.DataFrame({"path": paths, "line_no": nums, "line": lines})


def numbered_lines_of(files: DataFrame, strip_prefix: str = "", chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Numbered lines of the files listed in ``files`` (columns ``path``, ``length``).

    Files are cut into byte ranges of ``chunk_bytes``.  A first pass counts each range's
    line feeds in parallel; a running sum over the small per-file range table gives
    each range the number of its first line; a second pass reads the ranges in
    parallel.  A line belongs to the range where it starts.  Python tasks open the
    files, so they must be on a file system mounted on every worker.
    """
    from pyspark.sql import Window

    from ..session import ship_package

    spark = files.sparkSession
    ship_package(spark)
    files = files.select("path", "length").where(F.col("length") > 0)
    chunks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0), ((F.col("length") + F.lit(chunk_bytes - 1)) / F.lit(chunk_bytes)).cast("long") - 1)).alias("chunk"))
    chunks = chunks.select("path", "chunk", (F.col("chunk") * chunk_bytes).alias("start"),
                           F.least(F.col("length"), (F.col("chunk") + 1) * chunk_bytes).alias("end"))
    # An explicit partition count spreads the ranges over tasks (adaptive execution would
    # otherwise merge these tiny rows into a few); a task reads several ranges in turn
    # once ranges outnumber four tasks per core.
    n = max(1, min(chunks.count(), 4 * spark.sparkContext.defaultParallelism))
    spread = chunks.repartition(n)
    counts = spread.mapInPandas(_count_newlines, "path string, chunk long, newlines long")
    w = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "chunk", F.coalesce(F.sum("newlines").over(w), F.lit(0)).alias("newlines_before"))
    plan = spread.join(offsets, ["path", "chunk"]).repartition(n)
    lines = plan.mapInPandas(_read_chunk_lines, "path string, line_no long, line string")
    shown = F.regexp_replace(F.col("path"), "^file:(//)?", "")
    if strip_prefix:
        shown = F.when(shown.startswith(strip_prefix), F.substring(shown, len(strip_prefix) + 1, 1 << 30)).otherwise(shown)
    return lines.select(shown.alias("file_path"), "line_no", "line")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and sizes of every file under ``folder`` (file contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length"))


def new_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths and sizes of files as they arrive in ``folder``, each file once.

    The file stream source records the files it has listed in the query's checkpoint,
    so a restart neither re-reads nor skips a file.  File contents are not read here.
    """
    r = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
         .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).select("path", "length")


def read_numbered_lines(spark: SparkSession, folder: str, strip_prefix: str = "",
                        chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every file under ``folder`` as numbered lines, with large files read in parallel."""
    return numbered_lines_of(list_files(spark, folder), strip_prefix, chunk_bytes)
