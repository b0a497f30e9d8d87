"""Questions about one moment: what had arrived by then, and who was active.

Events are never sorted as a whole.  What changes over time is small next to
them, so it is brought into hourly bands first, and each band also gets what
was true when it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.time import utc_hour
from logtally.operators.joins import join_lookup
from logtally.operators.sessions import user_sessions


def data_freshness(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """``events`` (with ``ts``) and, as ``newest_hour``, the newest covered hour that had landed by ``ts``.

    A late file for an older hour changes nothing; before the first landing
    ``newest_hour`` is null.  The manifest is reduced to the moments at which
    the newest hour rose, at most one for each hour.  Such a moment goes into
    every hourly band until the next one, so an event meets few of them, and
    events are not moved while the bands are small enough to broadcast.
    """
    landed = manifest.where("landed_at is not null and period_start is not null")
    first = landed.groupBy("period_start").agg(F.min("landed_at").alias("since"))
    # One row for each covered hour, so one task can order them.
    newest = first.select("since", F.max("period_start").over(Window.orderBy("since")).alias("newest_hour"))
    rises = newest.groupBy("newest_hour").agg(F.min("since").alias("since"))
    rises = rises.withColumn("until", F.lead("since").over(Window.orderBy("since")))
    last = rises.where("until is null").select("since", "newest_hour").first()
    if last is None:
        return events.withColumn("newest_hour", F.lit(None).cast("timestamp"))
    band = F.explode(F.sequence(utc_hour("since"), utc_hour("until"), F.expr("interval 1 hour")))
    bands = (
        rises.where("until is not null")
        .select(band.alias("_band"), F.struct("newest_hour", "since").alias("rise"))
        .groupBy("_band")
        .agg(F.collect_list("rise").alias("_rises"))
    )
    known = F.array_max(F.filter("_rises", lambda rise: rise["since"] <= F.col("ts")))["newest_hour"]
    # What landed last holds for all later events.
    latest = F.when(F.col("ts") >= F.lit(last.since), F.lit(last.newest_hour))
    return (
        join_lookup(events.withColumn("_band", utc_hour("ts")), bands, on="_band")
        .withColumn("newest_hour", F.coalesce(latest, known))
        .drop("_band", "_rises")
    )


def concurrent_users(events: DataFrame, active_s: int = 1800) -> DataFrame:
    """``(hour, peak, peak_at)``: the most users active at one moment of each UTC hour, and the first such moment.

    A user is active from each event on for ``active_s`` seconds, the end
    excluded.  Users' stretches of activity are cut to one step up and one
    down.  Steps are summed by moment, then by hour, and each hour starts with
    the sum of all hours before it, so no task follows the count for longer
    than an hour.
    """
    stretches = user_sessions(events, timeout_s=active_s)
    end = F.timestamp_micros(F.unix_micros("session_end") + active_s * 1_000_000)
    step = F.explode(F.array(F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))
    steps = stretches.select(step.alias("step")).groupBy("step.at").agg(F.sum("step.change").alias("change")).withColumn("hour", utc_hour("at"))
    # One row for each hour with a step, so one task can order them.
    in_time = Window.orderBy("hour")
    hours = steps.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour",
        (F.sum("change").over(in_time) - F.col("change")).alias("before"),
        F.sum("change").over(in_time).alias("after"),
        F.lead("hour").over(in_time).alias("next"),
    )
    opening = hours.select(F.col("hour").alias("at"), F.col("before").alias("change"), "hour")
    within = Window.partitionBy("hour").orderBy("at")
    moments = steps.unionByName(opening).groupBy("hour", "at").agg(F.sum("change").alias("change")).select("hour", "at", F.sum("change").over(within).alias("users"))
    # Nobody came or went in these hours, but somebody was active throughout.
    hour = F.expr("interval 1 hour")
    between = F.explode(F.sequence(F.col("hour") + hour, F.col("next") - hour, hour))
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + hour)).select(between.alias("hour"), F.col("after").alias("users"))
    peaks = moments.unionByName(quiet.withColumn("at", F.col("hour"))).where("users > 0")
    best = peaks.groupBy("hour").agg(F.min(F.struct((-F.col("users")).alias("fewest"), "at")).alias("best"))
    return best.select("hour", (-F.col("best.fewest")).alias("peak"), F.col("best.at").alias("peak_at"))
