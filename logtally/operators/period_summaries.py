"""Small stored summaries that answer questions about any period without the traffic log.

* Subscribers: one theta sketch per day.  A sketch is a set of bounded size,
  so days can be united, intersected and subtracted, and adding the same lines
  twice changes nothing.
* Sizes of records: one KLL sketch per delivered file, which covers one hour
  of one gateway.  Sketches of a period are merged when a quantile is asked
  for.  They count every value they are given, so a file's sketch is replaced
  when the file is summarised again.

Both are kept as versioned tables: a run that is stopped leaves the version
before it, and running again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.time import utc_day
from logtally.sinks import tables

# Sketches keep 2 ** 14 hashes, at most 128 KiB: a standard error of 0.8% of all subscribers compared.
LOG_ENTRIES = 14
# Ranks are off by less than 0.5% of the records in 99% of cases, at about 8 KiB a sketch.
KLL_K = 800

DAY_SCHEMA = "day date, subscribers binary"
FILE_SCHEMA = "src_file string, collector string, period_start timestamp, records binary"


def _next_version(spark: SparkSession, table_path: str) -> int:
    return max(tables.committed_versions(spark, table_path), default=-1) + 1


def add_active_subscribers(lines: DataFrame, table_path: str) -> None:
    """Take ``lines`` (``msisdn, period_start``) into the summaries of their UTC days; repeated lines add nothing."""
    spark = lines.sparkSession
    # Hashes, as a sketch ignores empty strings.
    fresh = lines.groupBy(utc_day("period_start").alias("day")).agg(F.theta_sketch_agg(F.xxhash64("msisdn"), LOG_ENTRIES).alias("subscribers"))
    both = tables.read_latest(spark, table_path, DAY_SCHEMA).unionByName(fresh)
    merged = both.groupBy("day").agg(F.theta_union_agg("subscribers", LOG_ENTRIES).alias("subscribers"))
    tables.write_version(merged, table_path, _next_version(spark, table_path))


def compare_days(spark: SparkSession, table_path: str, pairs: DataFrame | None = None) -> DataFrame:
    """``(from_day, to_day, returning, lost, gained)``: estimated subscribers that two days share or don't.

    ``pairs`` holds the days to compare as ``from_day, to_day``; without it,
    every day is compared with every later one.  Only summaries are read.
    """
    days = tables.read_latest(spark, table_path, DAY_SCHEMA)
    if pairs is None:
        known = F.array_sort(F.collect_set("day"))
        later = days.select("day").agg(known.alias("days")).select(F.explode("days").alias("from_day"), "days")
        pairs = later.select("from_day", F.explode(F.filter("days", lambda day: day > F.col("from_day"))).alias("to_day"))
    before, after = (days.select(F.col("day").alias(f"{side}_day"), F.col("subscribers").alias(side)) for side in ("from", "to"))
    sides = pairs.join(before, "from_day").join(after, "to_day")
    return sides.select(
        "from_day",
        "to_day",
        *(
            F.theta_sketch_estimate(sketch).cast("double").alias(name)
            for name, sketch in (
                ("returning", F.theta_intersection("from", "to")),
                ("lost", F.theta_difference("from", "to")),
                ("gained", F.theta_difference("to", "from")),
            )
        ),
    )


def add_record_sizes(lines: DataFrame, table_path: str) -> None:
    """Summarise the bytes of each record of the files in ``lines`` (``src_file, collector, period_start, up, down``).

    Each landed line is to be given once.  Files that were summarised before are replaced.
    """
    spark = lines.sparkSession
    size = F.try_add("up", "down")
    fresh = lines.groupBy("src_file", "collector", "period_start").agg(F.kll_sketch_agg_bigint(size, KLL_K).alias("records"))
    earlier = tables.read_latest(spark, table_path, FILE_SCHEMA)
    version = _next_version(spark, table_path)
    # Written first on its own, so the log is read once.
    tables.write_version(fresh, f"{table_path}/fresh", version)
    fresh = tables.read_version(spark, f"{table_path}/fresh", version)
    tables.write_version(earlier.join(fresh.select("src_file"), "src_file", "left_anti").unionByName(fresh), table_path, version)


def record_size_quantiles(
    spark: SparkSession, table_path: str, by: Sequence = (), ranks: Sequence[float] = (0.5, 0.9, 0.99), start: str | None = None, end: str | None = None
) -> DataFrame:
    """``records`` (their number) and the ``quantiles`` of their bytes for each value of ``by``.

    Only hours from ``start`` on and before ``end`` count.  ``by`` takes
    columns over ``src_file``, ``collector`` and ``period_start``.
    """
    files = tables.read_latest(spark, table_path, FILE_SCHEMA)
    if start is not None:
        files = files.where(F.col("period_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        files = files.where(F.col("period_start") < F.lit(end).cast("timestamp"))
    merged = files.groupBy(*by).agg(F.kll_merge_agg_bigint("records", KLL_K).alias("merged"))
    known = merged.where(F.kll_sketch_get_n_bigint("merged") > 0)
    quantiles = F.kll_sketch_get_quantile_bigint("merged", F.array(*map(F.lit, ranks)))
    return known.withColumns({"records": F.kll_sketch_get_n_bigint("merged"), "quantiles": quantiles}).drop("merged")
