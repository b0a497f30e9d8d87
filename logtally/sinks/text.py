"""Text record files: ``key TAB values`` lines without header, quoting or escaping.

Values are joined by TAB or by a single space (``value_sep``).  Every field
is stringified and a null becomes the empty string, so fields never shift.
``mode`` is Spark's save mode: ``"error"`` refuses an existing path,
``"overwrite"`` replaces it.  A job that fails while writing leaves no part
files behind.

Files are written through Spark's committer, so a lost executor only reruns
its task; the output appears only when the whole job commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.session import checkpoint_root

_LINE_SEP = "\n"


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def record_line(key: str | Sequence[str], values: Sequence[str], value_sep: str = "\t") -> Column:
    """``key TAB v1<sep>v2...`` as one string column named ``value``."""
    keys = [key] if isinstance(key, str) else list(key)
    head = F.concat_ws("\t", *[_text(k) for k in keys])
    if not values:
        return head.alias("value")
    tail = F.concat_ws(value_sep, *[_text(v) for v in values])
    return F.concat_ws("\t", head, tail).alias("value")


def write_records(df: DataFrame, path: str, key: str | Sequence[str], values: Sequence[str], value_sep: str = "\t", mode: str = "error") -> None:
    """Write one record line per row, in parallel part files, in no particular order."""
    df.select(record_line(key, values, value_sep)).write.mode(mode).option("lineSep", _LINE_SEP).text(path)


def write_sharded(
    df: DataFrame,
    path: str,
    key: str,
    values: Sequence[str],
    num_shards: int = 1,
    value_sep: str = "\t",
    mode: str = "error",
) -> None:
    """Write ``num_shards`` files; each key goes to the shard its hash picks, and each shard is key-sorted.

    Strings sort by their UTF-8 bytes.  With one shard the output is a single
    globally sorted file written by one task; ask for more shards when the
    output is large.
    """
    placed = df.repartition(num_shards, F.col(key)).sortWithinPartitions(key)
    placed.select(record_line(key, values, value_sep)).write.mode(mode).option("lineSep", _LINE_SEP).text(path)


def write_by_area(
    df: DataFrame,
    path: str,
    key: str,
    values: Sequence[str],
    area: str = "area",
    value_sep: str = " ",
    mode: str = "error",
) -> None:
    """Write a separate key-sorted output per area under ``<path>/<area>=<n>/``.

    The area lives in the directory name, not in the line.  Rows are range
    partitioned on ``(area, key)`` so a large area spreads over several tasks;
    read in file-name order, each area directory is in key order.
    """
    placed = df.repartitionByRange(F.col(area), F.col(key)).sortWithinPartitions(area, key)
    out = placed.select(F.col(area), record_line(key, values, value_sep))
    out.write.mode(mode).option("lineSep", _LINE_SEP).partitionBy(area).text(path)


def write_ordered(
    df: DataFrame,
    path: str,
    order: Sequence[Column],
    key: str | Sequence[str],
    values: Sequence[str] = (),
    num_files: int | None = None,
    value_sep: str = "\t",
    mode: str = "error",
) -> None:
    """Write rows in a total order as range-split files.

    Every row of a file precedes every row of files whose names sort later,
    and each file is in order, so reading the files in name order gives the
    global order.  The sort runs in parallel: a sampled range exchange, then
    a sort inside each task.  Without ``num_files`` the number of ranges
    follows the data: adaptive execution merges adjacent small ranges, which
    keeps the order.
    """
    if num_files == 1:
        placed = df.repartition(1).sortWithinPartitions(*order)
    elif num_files:
        placed = df.repartitionByRange(num_files, *order).sortWithinPartitions(*order)
    else:
        placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select(record_line(key, values, value_sep)).write.mode(mode).option("lineSep", _LINE_SEP).text(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", _LINE_SEP).text(path)


def record_fields(value: Column, names: Sequence[str], value_sep: str = "\t") -> list[Column]:
    """Cut a record line back into ``key`` and the named values.

    Values are taken from the right, so a key that itself holds a TAB or a
    space is read back whole.
    """
    sep = "\\t" if value_sep == "\t" else " "
    vals = sep.join(["([^\\t ]*)"] * len(names))
    pattern = f"(?s)\\A(.*)\\t{vals}\\z" if names else "(?s)\\A(.*)\\z"
    out = [F.regexp_extract(value, pattern, 1).alias("key")]
    out += [F.regexp_extract(value, pattern, i + 2).alias(n) for i, n in enumerate(names)]
    return out


def read_records(spark: SparkSession, path: str, names: Sequence[str], value_sep: str = "\t") -> DataFrame:
    """Read record files back as ``(key, *names)``, all strings."""
    return _read(spark, path).select(*record_fields(F.col("value"), names, value_sep))


def read_by_area(spark: SparkSession, path: str, names: Sequence[str], value_sep: str = " ") -> DataFrame:
    """Read a per-area output back as ``(area, key, *names)``; the area comes from the directory name."""
    return _read(spark, path).select("area", *record_fields(F.col("value"), names, value_sep))


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with each line's 1-based position in file-name order: ``(pos, value)``.

    Positions are computed without moving lines to one task: every split of
    every file is counted, the counts are turned into running offsets over
    the (few) splits, and the small offsets table is joined back to the
    lines.  Within a split, lines keep the order they have in the file.
    """
    lines = _read(spark, path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Both sides below must see the same splits, which a second read of the
    # files would not promise.
    checkpoint_root(spark)
    lines = lines.checkpoint(eager=True)
    splits = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    # One row per file split, sized for the broadcast and joined back.
    offsets = offsets.checkpoint(eager=True)
    joined = join_lookup(lines, offsets, on=["_file", "_block"], how="inner")
    pos = F.col("_offset") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return joined.select(pos.cast("bigint").alias("pos"), "value")
