"""Parquet tables written by ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TYPED = "typed"
QUARANTINE = "quarantine"


def write_typed_and_quarantine(parsed: DataFrame, path: str, typed_cols: list[str], mode: str = "overwrite") -> None:
    """Write valid rows to ``<path>/kind=typed`` and malformed ones to ``<path>/kind=quarantine`` in one job.

    ``parsed`` carries a ``reason`` column (null when valid) and the raw
    ``line``.  Both tables come out of a single pass and a single commit: a
    job stopped halfway leaves nothing, and running it again rewrites the
    same rows, so a restart never duplicates or loses a line.
    """
    kind = F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE))
    keys = [c for c in ("src_file", "line_no") if c in parsed.columns]
    extra = [c for c in typed_cols if c not in keys]
    out = parsed.select(kind.alias("kind"), *keys, *extra, "line", "reason")
    out.write.mode(mode).partitionBy("kind").parquet(path)


def read_typed(spark: SparkSession, path: str, typed_cols: list[str]) -> DataFrame:
    """The valid rows written by ``write_typed_and_quarantine``."""
    return spark.read.parquet(path).where(F.col("kind") == TYPED).select(*typed_cols)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed rows written by ``write_typed_and_quarantine``."""
    return spark.read.parquet(path).where(F.col("kind") == QUARANTINE).drop("kind")


# Versioned tables ---------------------------------------------------------
#
# A table that a job keeps current is stored as immutable versions
# ``<table>/v=<n>``, written with overwrite: a run repeated after a failure
# rewrites its own version and nothing else.  A version counts once Spark's
# committer has written its ``_SUCCESS`` marker.  A version is either a whole
# snapshot, of which the newest is read, or the sums of one micro-batch, which
# are added up on reading.  Old versions stay in place; retention belongs to
# the storage's housekeeping.


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Versions of the table whose write has committed, ascending."""
    fs, root = _fs_and_path(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            done = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    """One committed version of a versioned table."""
    return spark.read.parquet(f"{table_path}/v={version}")


def read_latest(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema)
    return read_version(spark, table_path, versions[-1])


def write_version(df: DataFrame, table_path: str, version: int) -> None:
    """Write (or rewrite, when a batch is replayed) one version of a versioned table."""
    df.write.mode("overwrite").parquet(f"{table_path}/v={version}")


def read_batch_sums(spark: SparkSession, table_path: str, schema: str, below: int | None = None) -> DataFrame:
    """The partial sums of all committed batches, or of those numbered ``below`` one, still to be added up by key."""
    versions = [v for v in committed_versions(spark, table_path) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_path}/v={v}" for v in versions])
