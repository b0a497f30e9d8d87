"""Integer pairs ``(k, v)``: distinct pairs, total orders and per-key summaries.

Sorting compares true 64-bit values, so pairs whose second numbers differ by
a multiple of 2^32 stay distinct and ordered.  Duplicates are removed before
sorting: a sort followed by a distinct would lose the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sinks import text as sinks


def distinct_pairs(df: DataFrame, cols: Sequence[str] = ("k", "v")) -> DataFrame:
    """One row per distinct pair (map-side partial de-duplication, then a hashed exchange)."""
    return df.select(*cols).distinct()


def pair_order(cols: Sequence[str] = ("k", "v"), ascending: Sequence[bool] = (False, True)) -> list[Column]:
    """Sort expressions: by default first column descending, second ascending."""
    return [F.col(c).asc() if a else F.col(c).desc() for c, a in zip(cols, ascending)]


def sort_pairs(df: DataFrame, cols: Sequence[str] = ("k", "v"), ascending: Sequence[bool] = (False, True)) -> DataFrame:
    """The distinct pairs in total order (by default first column descending, second ascending).

    Duplicates are removed first, then a sampled range exchange and
    per-task sorts order the rows; the order holds for actions that keep it,
    such as writing or ``collect``.
    """
    return distinct_pairs(df, cols).orderBy(*pair_order(cols, ascending))


def write_sorted_pairs(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    cols: Sequence[str] = ("k", "v"),
    ascending: Sequence[bool] = (False, True),
    num_files: int | None = None,
    mode: str = "error",
) -> DataFrame:
    """Write the distinct pairs in total order as ``k TAB v`` files and return ``(pos, k, v)``.

    ``num_files=1`` gives one file; otherwise the pairs are range-split over
    several files in name order.  ``pos`` is each pair's 1-based position as
    read back from the written files, not a re-ranking, so it shows the
    order the files really hold.
    """
    pairs = distinct_pairs(df, cols)
    order = pair_order(cols, ascending)
    sinks.write_ordered(pairs, path, order, cols[0], [cols[1]], num_files=num_files, mode=mode)
    back = sinks.read_positions(spark, path)
    fields = sinks.record_fields(F.col("value"), [cols[1]])
    return back.select(
        "pos", fields[0].cast("bigint").alias(cols[0]), fields[1].cast("bigint").alias(cols[1])
    )


def key_summary(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per ``k``: ``lines``, ``distinct_v``, ``min_v``, ``max_v``.

    Spark evaluates the distinct count by first de-duplicating ``(k, v)``
    on an exchange hashed on both columns, which spreads a hot ``k``.
    """
    return df.groupBy(k).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(v).alias("distinct_v"),
        F.min(v).alias("min_v"),
        F.max(v).alias("max_v"),
    )


def value_groups(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per ``k``: ``vs``, its distinct ``v`` values ascending.

    Pairs are de-duplicated first, so the collected list holds each value
    once; the list of a key holds all its distinct values by definition.
    """
    return distinct_pairs(df, (k, v)).groupBy(k).agg(F.array_sort(F.collect_list(v)).alias("vs"))


def duplicate_pairs(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """``(k, v, n)`` for pairs occurring on two or more lines."""
    return df.groupBy(k, v).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
