"""Plain text files read as one bag of lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Iterable[str], with_path: bool = False) -> DataFrame:
    """Read files, directories or globs as one bag of lines (several paths act as UNION ALL).

    Lines end at LF, CR or CRLF.  Invalid UTF-8 is replaced by U+FFFD so that
    different broken byte sequences do not become different keys.  As with any
    Hadoop-style text input, names starting with ``_`` or ``.`` are skipped,
    plain subdirectories are not searched and a path given twice is read twice.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(path_list)
    cols = [F.make_valid_utf8(F.col("value")).alias("line")]
    if with_path:
        cols.insert(0, F.col("_metadata.file_path").alias("path"))
    return df.select(*cols)
