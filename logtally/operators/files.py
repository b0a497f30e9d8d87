"""Operators over a file tree held as one row per file (``path, modified_at, length, content``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import split_text_lines
from logtally.session import checkpoint_root
from logtally.sources.files import is_hidden, visible_files, with_text


def loadable_files(files: DataFrame) -> DataFrame:
    """Visible, non-empty files, stored bytes unchanged: ``path, length, content``."""
    return visible_files(files).where(F.col("length") > 0).select("path", "length", "content")


def line_counts(files: DataFrame) -> DataFrame:
    """``(path, lines)`` for every visible file, empty ones included (0 lines)."""
    n = F.size(split_text_lines("text"))
    return with_text(visible_files(files)).select("path", n.cast("bigint").alias("lines"))


def is_log_file(path: str = "path"):
    """True when the path, after removing a final ``.gz``, ends with ``.log``."""
    p = F.regexp_replace(F.col(path), r"\.gz\z", "")
    return p.endswith(".log")


def duplicate_contents(files: DataFrame) -> DataFrame:
    """``(path, length, group_path)`` for every non-empty file whose bytes equal another file's.

    Files are grouped on (length, SHA-256 of the bytes), so only a 32-byte
    digest per file crosses the shuffle, never the contents.  ``group_path``
    is the smallest path of the group.  Group sizes come from an aggregate
    joined back on the digest; adaptive execution splits a very large group
    on the join side.  The digests are checkpointed, so contents are read once.
    """
    checkpoint_root(files.sparkSession)
    keyed = files.where(F.col("length") > 0).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("_digest")
    ).checkpoint()
    groups = keyed.groupBy("length", "_digest").agg(
        F.count(F.lit(1)).alias("_n"), F.min("path").alias("group_path")
    ).where(F.col("_n") >= 2)
    return keyed.join(groups, ["length", "_digest"], "inner").select("path", "length", "group_path")


def directory_sizes(files: DataFrame) -> DataFrame:
    """``(dir, files, bytes)`` for every directory, counting everything beneath it.

    Each file contributes one row per proper prefix of its path that ends just
    before a ``/`` (the empty root prefix excluded); the aggregate is partial on
    the map side, so the root directory, which sees every file, costs one row
    per task in the shuffle.
    """
    parts = F.split(F.col("path"), "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"),
    )
    dirs = files.select(
        F.explode(F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))).alias("dir"),
        "length",
    ).where(F.col("dir") != F.lit(""))
    return dirs.groupBy("dir").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def hidden_flag(files: DataFrame) -> DataFrame:
    """``files`` with a ``hidden`` column."""
    return files.withColumn("hidden", is_hidden("path"))
