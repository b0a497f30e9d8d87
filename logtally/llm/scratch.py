"""Intermediate tables that a job writes to the shared folder and removes again, and the memory of its tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtally.session import scratch_path


class ScratchTables:
    """Parquet tables for one run: smaller than checkpoints, gone once ``clear`` is called."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, computed now and read back from the shared folder."""
        path = scratch_path(self.spark, "rows")
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables written so far; what was read from them must be computed by then.

        Spark removes the shuffle files behind them once the driver has
        collected its garbage, which it may not do for long by itself.
        """
        for path in self.paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths.clear()
        self.spark._jvm.System.gc()


@contextmanager
def small_batches(spark: SparkSession, size: int = 2 << 20) -> Iterator[None]:
    """Jobs that run inside hand rows to Python in batches of about ``size`` bytes, however long their texts are."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
