"""Pack many small files into few large containers.

A packed tree is stored in two parts: ``packs/pack=<n>/container=<name>/``
holds the files that run ``n`` packed, and ``index/v=<n>/`` names each file's
container, so one file is read from its container alone.  The index is only
written after every file was read back unchanged; until then the tree of the
run before stays in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.sinks import tables

FILE_COLUMNS = ["path", "modified_at", "length", "content"]
PACKED_SCHEMA = "path string, modified_at timestamp, length bigint, content binary, container string"
INDEX_SCHEMA = "path string, container string, pack bigint"


def assign_containers(sizes: DataFrame, limit: int, bands: int = 256) -> DataFrame:
    """``(path, container)`` for files ``path, length``, each path once.

    Think of all files laid end to end and cut every ``limit`` bytes.  What
    lies between two cuts shares a container, and a file that a cut goes
    through gets its own.  So none holds more than ``limit`` bytes unless it
    holds one file, and T bytes take at most ``2 * T / limit + 1``.  The sums
    are taken in bands of files, each starting with the bytes before it.
    """
    banded = sizes.select("path", "length", F.pmod(F.xxhash64("path"), F.lit(bands)).alias("band"))
    totals = banded.groupBy("band").agg(F.sum("length").alias("bytes"))
    # One row for each band, so one task can order them.
    before = totals.select("band", (F.sum("bytes").over(Window.orderBy("band")) - F.col("bytes")).alias("before"))
    in_band = Window.partitionBy("band").orderBy("path")
    ends = banded.withColumn("end", F.sum("length").over(in_band)).join(F.broadcast(before), "band").withColumn("end", F.col("before") + F.col("end"))
    first = F.floor((F.col("end") - F.col("length")) / limit)
    # A file that ends at a cut still lies before it.
    last = F.greatest(first, F.ceil(F.col("end") / limit) - 1)
    name = F.when(first == last, F.format_string("part-%08d", first)).otherwise(F.format_string("cut-%08d", first))
    return ends.select("path", name.alias("container"))


def pack_files(files: DataFrame, table_path: str, limit: int = 128 << 20) -> int:
    """Pack ``files`` (``path, modified_at, length, content``, each path once), replacing the tree packed before; returns the run's number."""
    spark = files.sparkSession
    run = max(tables.committed_versions(spark, f"{table_path}/index"), default=-1) + 1
    placed = assign_containers(files.select("path", F.octet_length("content").cast("long").alias("length")), limit)
    packed = join_lookup(files.select(*FILE_COLUMNS), placed, on="path", how="inner")
    pack = f"{table_path}/packs/pack={run}"
    packed.repartition("container").sortWithinPartitions("container", "path").write.mode("overwrite").partitionBy("container").parquet(pack)

    stored = spark.read.schema(PACKED_SCHEMA).parquet(pack)
    changed = changed_files(files, stored).count()
    if changed:
        raise RuntimeError(f"{changed} files were not read back as they are; the tree packed before stays in force")
    tables.write_version(stored.select("path", "container", F.lit(run).cast("long").alias("pack")), f"{table_path}/index", run)
    return run


def changed_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Paths that are not in both trees equally often with the same time, size and bytes."""

    def facts(tree: DataFrame, sign: int) -> DataFrame:
        return tree.select("path", "modified_at", "length", F.sha2("content", 256).alias("digest"), F.lit(sign).alias("sign"))

    both = facts(files, 1).unionByName(facts(stored, -1))
    return both.groupBy("path", "modified_at", "length", "digest").agg(F.sum("sign").alias("excess")).where("excess <> 0").select("path").distinct()


def read_packed(spark: SparkSession, table_path: str) -> DataFrame:
    """All files of the packed tree, each with the ``container`` that holds it."""
    runs = tables.committed_versions(spark, f"{table_path}/index")
    if not runs:
        return spark.createDataFrame([], PACKED_SCHEMA)
    return spark.read.schema(PACKED_SCHEMA).parquet(f"{table_path}/packs/pack={runs[-1]}")


def read_packed_file(spark: SparkSession, table_path: str, path: str) -> DataFrame:
    """One file of the packed tree (no row if there is none), read from its own container."""
    entry = tables.read_latest(spark, f"{table_path}/index", INDEX_SCHEMA).where(F.col("path") == path).first()
    held = read_packed(spark, table_path)
    return held.where((F.col("container") == entry.container) & (F.col("path") == path) if entry else F.lit(False))
