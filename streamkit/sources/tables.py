"""Loading the landed event tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``base``; projecting early lets the scan prune columns."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def load_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1,
                glob: str | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, a few files per micro-batch.

    New files are picked up once each; the file source records what it has read in
    the query's checkpoint, so a restart neither re-reads nor skips a file.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
