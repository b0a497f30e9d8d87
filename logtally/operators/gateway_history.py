"""Which gateway served a subscriber from when to when, kept current as files land.

Two versioned tables are kept: ``counts``, the lines of each subscriber, hour
and gateway by file, one version for each run, and ``periods``, the history
itself.  A run counts the files that are new and works out the periods of the
subscribers in them from all their counts, so a late file also corrects the
past.  Other subscribers' periods are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.sinks import tables

COUNT_SCHEMA = "src_file string, msisdn string, collector string, period_start timestamp, lines long"
PERIOD_SCHEMA = "msisdn string, collector string, valid_from timestamp, valid_to timestamp"


def gateway_periods(counts: DataFrame) -> DataFrame:
    """``(msisdn, collector, valid_from, valid_to)`` from the ``lines`` of each subscriber, hour and gateway.

    The gateway of an hour is the one with most lines, of equal ones the first
    by name.  Hours without lines end no period; the last one has no end.
    """
    hourly = counts.groupBy("msisdn", "period_start", "collector").agg(F.sum("lines").alias("lines"))
    best = hourly.groupBy("msisdn", "period_start").agg(F.min(F.struct(-F.col("lines"), "collector")).alias("best"))
    by_hour = Window.partitionBy("msisdn").orderBy("period_start")
    served = best.select("msisdn", "period_start", F.col("best.collector").alias("collector"))
    changes = served.withColumn("before", F.lag("collector").over(by_hour)).where("before is null or before <> collector")
    return changes.select("msisdn", "collector", F.col("period_start").alias("valid_from"), F.lead("period_start").over(by_hour).alias("valid_to"))


def add_landed_files(lines: DataFrame, table_path: str) -> None:
    """Take the files in ``lines`` (``src_file, msisdn, collector, period_start``) into the history, each file once.

    Each landed line is to be given once.  A run without new files changes nothing.
    """
    spark = lines.sparkSession
    counts_path, periods_path = f"{table_path}/counts", f"{table_path}/periods"
    # A run counts once its periods are committed; counts of a run that was stopped are written again.
    runs = tables.committed_versions(spark, periods_path)
    run = max(runs, default=-1) + 1
    counts = tables.read_batch_sums(spark, counts_path, COUNT_SCHEMA, below=run)
    new = lines.join(counts.select("src_file").distinct(), "src_file", "left_anti")
    tables.write_version(new.groupBy("src_file", "msisdn", "collector", "period_start").agg(F.count("*").alias("lines")), counts_path, run)
    touched = tables.read_version(spark, counts_path, run).select("msisdn").distinct()
    if touched.isEmpty() and runs:
        return
    own = tables.read_batch_sums(spark, counts_path, COUNT_SCHEMA, below=run + 1).join(touched, "msisdn", "left_semi")
    kept = tables.read_latest(spark, periods_path, PERIOD_SCHEMA).join(touched, "msisdn", "left_anti")
    tables.write_version(kept.unionByName(gateway_periods(own)), periods_path, run)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The periods as of the last run: ``msisdn, collector, valid_from, valid_to``."""
    return tables.read_latest(spark, f"{table_path}/periods", PERIOD_SCHEMA)
