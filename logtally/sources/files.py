"""Directory trees of raw files, one row per file.

A file tree arrives either as a real directory (``read_files`` uses Spark's
``binaryFile`` source) or as a table with the same shape, one row per stored
file: ``path``, ``modified_at``, ``length``, ``content``.  The helpers here
work on either.

A file is *hidden* when its name (the part after the last ``/``) starts with
``.`` or ``_``, the rule Hadoop and Spark inputs use to skip markers such as
``_SUCCESS``.
"""

from __future__ import annotations

import gzip
import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from logtally._shipping import ship_with_tasks
from logtally.functions.text import split_text_lines

ship_with_tasks(__name__)

# A tree is walked by tasks from the level on that has this many folders.
_BRANCHES = 32
_MOST_WALKS = 1000


def file_name(path: str | Column) -> Column:
    """The part of the path after its last ``/``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def is_hidden(path: str | Column) -> Column:
    """True when the file name starts with ``.`` or ``_``."""
    return F.substring(file_name(path), 1, 1).isin(".", "_")


def _skipped_by_listing(name: str) -> bool:
    """Whether Spark's listing leaves out a folder of this name; partition folders and Parquet summaries may begin with ``_``."""
    listed = name.startswith(("_metadata", "_common_metadata")) or (name.startswith("_") and "=" in name)
    return name.startswith((".", "_")) and not listed


def _folders_in(folder: str) -> list[str]:
    with os.scandir(folder) as entries:
        return [entry.path for entry in entries if entry.is_dir()]


def _folders_below(folder: str) -> Iterator[str]:
    """``folder`` and all folders below it, each listed once."""
    waiting = [folder]
    while waiting:
        yield (one := waiting.pop())
        waiting += _folders_in(one)


def _hidden_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders at any depth into which Spark's own listing does not descend.

    Tasks walk the branches of a mounted tree, so every folder is listed once.
    Elsewhere each level of the tree is one listing inside the file system's
    client; only hidden names are looked at here.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    base = hadoop.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if base.toUri().getScheme() == "file" and fs.isDirectory(base):
        top = base.toUri().getPath()
        passed, branches = [], [top]
        while branches and len(branches) < _BRANCHES:
            passed += branches
            branches = [below for folder in branches for below in _folders_in(folder)]
        if branches:
            walked = spark.sparkContext.parallelize(branches, min(len(branches), _MOST_WALKS)).flatMap(_folders_below)
            passed += walked.filter(lambda path: _skipped_by_listing(path.rsplit("/", 1)[1])).collect()
        return [root + path[len(top) :] for path in passed if path != top and _skipped_by_listing(path.rsplit("/", 1)[1])]
    found, level = [], root
    while len(fs.globStatus(hadoop.Path(f"{level}/*"))):
        for status in fs.globStatus(hadoop.Path(f"{level}/[._]*")):
            if status.isDirectory() and _skipped_by_listing(status.getPath().getName()):
                found.append(status.getPath().toString())
        level += "/*"
    return found


def read_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Load a directory tree as ``(path, modified_at, length, content)``.

    ``path`` is made relative to ``root`` and starts with ``/``.  Hidden and
    empty files are skipped; visible files below a hidden folder are not.
    Selecting only ``path``, ``length`` and ``modified_at`` does not read any
    content.
    """
    base = spark._jvm.org.apache.hadoop.fs.Path(root)
    qualified = base.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/")
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load([root, *(_hidden_folders(spark, qualified) if recursive else [])])
    )
    rel = F.substring(F.col("path"), len(qualified) + 1, 1 << 30)
    return df.where((F.col("length") > 0) & ~is_hidden("path")).select(
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose name does not start with ``.`` or ``_``."""
    return files.where(~is_hidden("path"))


def manifest(files: DataFrame) -> DataFrame:
    """One row per file with ``path, length, modified_at, hidden``; contents are never read."""
    return files.select("path", "length", "modified_at", is_hidden("path").alias("hidden"))


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


@pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes; null when they are not valid gzip."""
    return content.map(_gunzip_one)


def decoded_text(path: str | Column = "path", content: str | Column = "content") -> Column:
    """File content as text: ``.gz`` decompressed, UTF-8 decoded, a leading byte-order mark dropped.

    Each maximal invalid UTF-8 subpart becomes U+FFFD.  A ``.gz`` file that is
    cut short or no valid gzip fails the job, which names the file.  Only files whose path ends in ``.gz`` go
    through the Python decompressor; all other content stays in the JVM.
    """
    p = F.col(path) if isinstance(path, str) else path
    c = F.col(content) if isinstance(content, str) else content
    is_gz = p.endswith(".gz")
    # The inner CASE hands the decompressor nulls for plain files, so their
    # bytes are never shipped to Python.
    unpacked = gunzip(F.when(is_gz, c))
    damaged = F.raise_error(F.concat(F.lit("damaged gzip file: "), p)).cast("binary")
    raw = F.when(is_gz & c.isNotNull(), F.coalesce(unpacked, damaged)).when(~is_gz, c)
    text = F.make_valid_utf8(raw.cast("string"))
    return F.regexp_replace(text, "\\A\uFEFF", "")


def with_text(files: DataFrame) -> DataFrame:
    """``path, text``: each file's decoded text, computed in its own projection so it is decoded once."""
    return files.select("path", decoded_text().alias("text"))


def file_lines(files: DataFrame, with_line_no: bool = False) -> DataFrame:
    """One row per text line of each visible file: ``path, line`` (and ``line_no`` from 1).

    Lines are never null, so the outer explode followed by a null filter is
    the plain explode; it keeps Spark from inferring a filter on the decoded
    text that would be pushed ahead of the decoding and evaluate it twice.
    """
    vis = with_text(visible_files(files)).select("path", split_text_lines("text").alias("lines"))
    if with_line_no:
        out = vis.select("path", F.posexplode_outer("lines").alias("pos", "line"))
        return out.where(F.col("line").isNotNull()).select("path", (F.col("pos") + 1).alias("line_no"), "line")
    return vis.select("path", F.explode_outer("lines").alias("line")).where(F.col("line").isNotNull())
