"""Incremental loads that keep a table current with a growing file tree.

The table is stored in two parts:

* ``loads/load=<n>/``: the files read by run ``n``, bytes included; a file's
  bytes are written once, by the run that first sees that version of it;
* ``index/v=<n>/``: one small row per current file (``path, modified_at,
  load``), a new committed version per run.

Each run compares the tree's listing (path and modification time, never
contents) with the newest committed index, reads the bytes of new or
changed files only, writes them as the next load and commits the next index
version, in which those rows replace earlier rows of the same path.  A run
that finds nothing new commits nothing.  A run stopped before its index
commit is simply redone by the next run, which rewrites the same load, so
stops lose and duplicate nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.sinks import tables
from logtally.sources.files import is_hidden

INDEX_SCHEMA = "path string, modified_at timestamp, load bigint"


def visible_nonempty(files: DataFrame) -> DataFrame:
    """Files that are neither hidden nor empty."""
    return files.where(~is_hidden("path") & (F.col("length") > 0))


def load_tree_increment(spark: SparkSession, files: DataFrame, table_path: str) -> int | None:
    """Load new or changed visible, non-empty files of ``files``; return the committed run number or None."""
    index_path = f"{table_path}/index"
    versions = tables.committed_versions(spark, index_path)
    index = tables.read_latest(spark, index_path, INDEX_SCHEMA)
    listing = visible_nonempty(files).select("path", "modified_at")
    changed = listing.join(index.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    if changed.limit(1).count() == 0:
        return None
    run = (versions[-1] + 1) if versions else 0
    fresh = join_lookup(files, changed.select("path"), on="path", how="left_semi")
    fresh.select("path", "modified_at", "length", "content").write.mode("overwrite").parquet(
        f"{table_path}/loads/load={run}"
    )
    loaded = spark.read.parquet(f"{table_path}/loads/load={run}").select("path", "modified_at")
    kept = index.join(loaded.select("path"), "path", "left_anti")
    tables.write_version(kept.unionByName(loaded.withColumn("load", F.lit(run).cast("bigint"))), index_path, run)
    return run


def read_tree_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current files: each path's row from the load its index entry points to."""
    index = tables.read_latest(spark, f"{table_path}/index", INDEX_SCHEMA)
    if not tables.committed_versions(spark, f"{table_path}/index"):
        return spark.createDataFrame([], "path string, modified_at timestamp, length bigint, content binary")
    loads = spark.read.parquet(f"{table_path}/loads")
    current = join_lookup(loads, index.select("path", "load"), on=["path", "load"], how="left_semi")
    return current.select("path", "modified_at", "length", "content")
