"""User sessions: runs of a user's events without a gap longer than a timeout.

A user may hold a large share of all events, so events are never ordered in
one group per user.  Sessions are first cut inside (user, hour) buckets,
which spreads a busy user over many tasks; each bucket yields session
fragments, a handful of rows per user and hour.  Fragments are then merged
per user: consecutive fragments join when the gap between them is at most
the timeout.  Inside a bucket fragments are already more than the timeout
apart, so only fragments meeting at bucket edges merge.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.time import utc_hour


def _runs(df: DataFrame, keys: list[str], start: str, end: str, timeout_s: int, order: list[str]) -> DataFrame:
    """Number the runs of rows per ``keys`` (ordered by ``order``) split where ``start`` follows the previous ``end`` by more than the timeout."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col(start)) - F.unix_micros(prev_end)
    new = F.when(prev_end.isNull() | (gap > F.lit(timeout_s * 1_000_000)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("_new", new).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """``(from_event, to_event, n, share)``: which event follows which for the same user.

    ``events`` holds ``user, event, ts, src_file, line_no``; rows without a
    user are left out.  Followers are found inside (user, hour) buckets.  Only
    the last event of each bucket then looks for the user's next bucket; all
    other rows are already summed per pair of events by that point.
    """
    known = events.where(F.col("user").isNotNull()).withColumn("hour", utc_hour("ts"))
    bucket = Window.partitionBy("user", "hour").orderBy("ts", "src_file", "line_no")
    inside = known.select("user", "hour", "event", F.lead("event").over(bucket).alias("next"), F.first("event").over(bucket).alias("opening"))
    at_end = F.col("next").isNull()
    summed = inside.groupBy("event", "next", *(F.when(at_end, F.col(c)).alias(c) for c in ("user", "hour", "opening"))).agg(
        F.count(F.lit(1)).alias("n")
    )
    following = F.lead("opening").over(Window.partitionBy("user").orderBy("hour"))
    pairs = summed.select(F.col("event").alias("from_event"), F.coalesce("next", following).alias("to_event"), "n")
    counts = pairs.where(F.col("to_event").isNotNull()).groupBy("from_event", "to_event").agg(F.sum("n").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_event")))


def user_sessions(events: DataFrame, user: str = "user", ts: str = "ts", timeout_s: int = 1800) -> DataFrame:
    """``(user, session_start, session_end, events)`` for every session of every user.

    ``events`` holds one row per event with a non-null user and timestamp.
    """
    ev = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(user).alias("_user"), F.col(ts).alias("_ts"), utc_hour(ts).alias("_bucket")
    )
    cut = _runs(ev, ["_user", "_bucket"], "_ts", "_ts", timeout_s, ["_ts"])
    fragments = cut.groupBy("_user", "_bucket", "_run").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    merged = _runs(fragments, ["_user"], "_start", "_end", timeout_s, ["_start", "_end"])
    sessions = merged.groupBy("_user", "_run").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_n").alias("events")
    )
    return sessions.select(F.col("_user").alias(user), "session_start", "session_end", "events")


def frequent_paths(events: DataFrame, least_percent: int = 2) -> DataFrame:
    """``(path, length, users)``: sequences of two events or more that ``least_percent`` of all users go through.

    ``events`` holds ``user, event, ts, src_file, line_no``.  A user takes a
    path if its events happen in that order, whatever happens in between, and
    counts once for it.  Paths of any length are found by growing frequent
    ones.  All events of one user are in one row.
    """
    own = F.array_sort(F.collect_list(F.struct("ts", "src_file", "line_no", "event")))
    users = events.where(F.col("user").isNotNull()).groupBy("user").agg(F.transform(own, lambda e: F.array(e["event"])).alias("sequence"))
    sequences = users.select("sequence").persist()
    try:
        total = sequences.count()
        if not total:
            return events.sparkSession.createDataFrame([], "path string, length int, users long")
        least = -(-total * least_percent // 100)
        # Half a user less, so that rounding the share never asks for one user more.
        share = float(Fraction(2 * least - 1, 2 * total))
        miner = PrefixSpan(minSupport=share, maxPatternLength=(1 << 31) - 1, maxLocalProjDBSize=1 << 22)
        found = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1).checkpoint()
    finally:
        sequences.unpersist()
    return found.select(F.array_join(F.flatten("sequence"), " ").alias("path"), F.size("sequence").alias("length"), F.col("freq").alias("users"))
