"""Streaming reads of landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files of one micro-batch, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream table ``name`` of ``folder``: ``<name>.parquet`` is one file, or a folder in which part files land.

    The schema is taken from the files present now; later files must share it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return stream_folder(spark, path, schema, max_files_per_trigger)
    # Streams read folders only: pick the one file out of its own.
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
