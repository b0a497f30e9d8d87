"""Close a day's traffic per subscriber for billing and book what lands later as corrections.

A day closes some hours after it ended.  Files that had landed by then make
its totals in the ``closed`` table; every other file is booked once in the
``corrections`` table, whose rows name the file they come from.  Each run adds
one version to both, and then one to ``days``, the list of days closed.  Only
with that last one does the run count: a run that was stopped is written
again, and what counts never changes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.numbers import as_long, wide_sum
from logtally.functions.time import utc_day
from logtally.operators.joins import join_lookup
from logtally.sinks import tables

DAY_SCHEMA = "day date"
CLOSED_SCHEMA = "day date, msisdn string, bytes decimal(38,0)"
CORRECTION_SCHEMA = "src_file string, day date, msisdn string, bytes decimal(38,0)"


def _files(manifest: DataFrame, closes_after_h: int) -> DataFrame:
    """Per file the day it covers, when that day closes, and when the file first landed, if known."""
    files = manifest.groupBy("src_file").agg(F.min(F.struct("delivery_id", "period_start")).alias("first"), F.min("landed_at").alias("landed_at"))
    day = utc_day("first.period_start")
    closing = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400 + closes_after_h * 3600)
    in_time = F.coalesce(F.col("landed_at") <= closing, F.lit(False))
    return files.select("src_file", "landed_at", day.alias("day"), closing.alias("closing"), in_time.alias("in_time"))


def close_days(lines: DataFrame, manifest: DataFrame, table_path: str, now: datetime | None = None, closes_after_h: int = 6) -> list[date]:
    """Close the days that are due by ``now`` (all of them without it), book corrections, and return the days closed.

    ``lines`` holds ``src_file, msisdn, up, down``, each landed line once.
    Files that land after ``now`` are left for a later run, and so are those
    that may still land before their day closes.
    """
    spark = lines.sparkSession
    files = _files(manifest, closes_after_h)
    if now is not None:
        moment = F.lit(now)
        files = files.where((F.col("closing") <= moment) & (F.col("landed_at").isNull() | (F.col("landed_at") <= moment)))
    run = _runs(spark, table_path)
    closed = tables.read_batch_sums(spark, f"{table_path}/days", DAY_SCHEMA)
    due = sorted(day for (day,) in files.select("day").distinct().join(closed, "day", "left_anti").collect())
    due_days = spark.createDataFrame([(day,) for day in due], DAY_SCHEMA)
    bytes_ = (wide_sum("up") + wide_sum("down")).alias("bytes")

    in_time = files.where("in_time").join(F.broadcast(due_days), "day").select("src_file", "day")
    closing = join_lookup(lines, in_time, on="src_file", how="inner").groupBy("day", "msisdn").agg(bytes_)
    tables.write_version(closing, f"{table_path}/closed", run)

    booked = tables.read_batch_sums(spark, f"{table_path}/corrections", CORRECTION_SCHEMA, below=run)
    late = files.where("not in_time").select("src_file", "day").join(booked.select("src_file").distinct(), "src_file", "left_anti")
    correcting = join_lookup(lines, late, on="src_file", how="inner").groupBy("src_file", "day", "msisdn").agg(bytes_)
    tables.write_version(correcting, f"{table_path}/corrections", run)
    tables.write_version(due_days.coalesce(1), f"{table_path}/days", run)
    return due


def _runs(spark: SparkSession, table_path: str) -> int:
    """How many runs count so far."""
    return max(tables.committed_versions(spark, f"{table_path}/days"), default=-1) + 1


def read_billing(spark: SparkSession, table_path: str) -> DataFrame:
    """``(day, msisdn, closed_total, correction)``; a side without lines is 0."""
    runs = _runs(spark, table_path)
    closed = tables.read_batch_sums(spark, f"{table_path}/closed", CLOSED_SCHEMA, below=runs).withColumn("late", F.lit(False))
    late = tables.read_batch_sums(spark, f"{table_path}/corrections", CORRECTION_SCHEMA, below=runs).drop("src_file").withColumn("late", F.lit(True))

    def part(which: bool) -> Column:
        return F.coalesce(as_long(wide_sum(F.when(F.col("late") == which, F.col("bytes")))), F.lit(0))

    return closed.unionByName(late).groupBy("day", "msisdn").agg(part(False).alias("closed_total"), part(True).alias("correction"))
