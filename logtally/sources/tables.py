"""Named Parquet tables inside one folder, as landed by the ingestion side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of part files.

    Reading is lazy: Catalyst prunes the columns and pushes filters into the
    Parquet scan of whatever query is built on top.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
