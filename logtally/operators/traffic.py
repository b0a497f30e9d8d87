"""Per-subscriber traffic: totals, home areas, rankings and shares.

The inputs are parsed traffic rows (``msisdn, up, down``).  All aggregates
are ``groupBy`` aggregates with map-side partial aggregation, so a subscriber
holding a large share of all lines costs one partial row per task in the
shuffle, never a hot reducer.  Area labels are computed after the
per-subscriber aggregate so that the lookup runs once per subscriber.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.areas import OTHER_AREA, home_area, number_prefix
from logtally.functions.numbers import as_long, exact_sum, wide_sum
from logtally.operators.joins import join_lookup
from logtally.session import checkpoint_root


def _checked_add(a: str, b: str) -> Column:
    """64-bit ``a + b`` that fails the job on overflow, whatever the session's ANSI setting."""
    total = F.try_add(F.col(a), F.col(b))
    return F.when(total.isNotNull(), total).otherwise(
        F.raise_error(F.lit(f"{a} + {b} leaves the 64-bit range")).cast("bigint")
    )


def record_totals(records: DataFrame) -> DataFrame:
    """``(msisdn, up, down, total)`` per record; those that no text line can hold or whose total leaves 64 bits are left out."""
    totals = records.select("msisdn", "up", "down", F.try_add("up", "down").alias("total"))
    return totals.where(F.col("total").isNotNull() & ~F.col("msisdn").rlike("[\\r\\n]"))


def traffic_totals(records: DataFrame, key: str = "msisdn", with_lines: bool = False) -> DataFrame:
    """``(msisdn, up, down, total[, lines])``: sums per subscriber, ``total = up + down``.

    Sums are exact, and one outside the 64-bit range fails the job; ``total`` is computed after the aggregate.
    """
    aggs = [exact_sum("up").alias("up"), exact_sum("down").alias("down")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    out = records.groupBy(key).agg(*aggs)
    cols = [key, "up", "down", _checked_add("up", "down").alias("total")]
    if with_lines:
        cols.append("lines")
    return out.select(*cols)


def assign_area(df: DataFrame, key: str = "msisdn", areas: DataFrame | None = None, default: int = OTHER_AREA) -> DataFrame:
    """Add ``area`` (and ``area_name`` when ``areas`` is given) from the number's first three characters.

    Without ``areas`` the built-in mapping applies as a CASE expression.  With
    an ``areas`` table ``(prefix, area[, area_name])`` the lookup is a left
    join; the table's prefixes must be unique, which is checked inside the
    plan, and the table is broadcast only when its size allows.
    """
    if areas is None:
        return df.withColumn("area", home_area(key, default=default))
    dup = F.count(F.lit(1)).over(Window.partitionBy("prefix"))
    checked = areas.select(
        "prefix",
        F.col("area").cast("int").alias("_area"),
        *([F.col("area_name").alias("_area_name")] if "area_name" in areas.columns else []),
        dup.alias("_dup"),
    ).where(F.assert_true(F.col("_dup") == 1, F.concat(F.lit("area prefix listed twice: "), F.col("prefix"))).isNull())
    lookup = checked.drop("_dup")
    joined = join_lookup(
        df.withColumn("_prefix", F.when(F.length(key) >= 3, number_prefix(key))),
        lookup,
        on=F.col("_prefix") == F.col("prefix"),
        how="left",
    )
    out = joined.withColumn("area", F.coalesce(F.col("_area"), F.lit(default)).cast("int"))
    if "_area_name" in lookup.columns:
        out = out.withColumn("area_name", F.col("_area_name"))
    return out.drop("_prefix", "prefix", "_area", "_area_name")


def traffic_totals_by_area(records: DataFrame, key: str = "msisdn", areas: DataFrame | None = None) -> DataFrame:
    """``(area, msisdn, up, down, total)``: one row per subscriber, labelled with its area."""
    totals = assign_area(traffic_totals(records, key), key, areas)
    return totals.select("area", key, "up", "down", "total")


def area_summary(records: DataFrame, key: str = "msisdn") -> DataFrame:
    """``(area, subscribers, lines, up, down, total)``: one row per area with lines.

    Lines are first summed per subscriber, so the distinct count is the row
    count of the per-subscriber aggregate.
    """
    per_sub = records.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), wide_sum("up").alias("up"), wide_sum("down").alias("down")
    )
    per_area = assign_area(per_sub, key).groupBy("area").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("lines").alias("lines"),
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
    )
    return per_area.select("area", "subscribers", "lines", "up", "down", _checked_add("up", "down").alias("total"))


def top_subscribers_by_area(records: DataFrame, k: int = 10, key: str = "msisdn") -> DataFrame:
    """``(area, rank, msisdn, total)``: the ``k`` largest totals of each area, ties by msisdn.

    The rank filter lets Spark insert a per-task group limit before the
    exchange, so each task ships at most ``k`` rows per area even though
    there are only a handful of areas.
    """
    totals = assign_area(traffic_totals(records, key), key)
    w = Window.partitionBy("area").orderBy(F.col("total").desc(), F.col(key).asc())
    ranked = totals.select("area", key, "total", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("area", F.col("rank").cast("int").alias("rank"), key, "total")


def hot_subscribers(records: DataFrame, threshold: float = 0.005, key: str = "msisdn") -> DataFrame:
    """``(msisdn, lines, share, total)`` for subscribers with at least ``threshold`` of all lines.

    The per-subscriber aggregate is checkpointed to the shared checkpoint
    folder, the total line count is read from it as one number, and the
    filter then runs on the checkpoint, so the input is scanned once.
    """
    per_sub = records.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), as_long(wide_sum("up") + wide_sum("down")).alias("total")
    )
    checkpoint_root(records.sparkSession)
    per_sub = per_sub.checkpoint(eager=True)
    n = per_sub.agg(F.sum("lines")).first()[0] or 0
    share = Fraction(threshold).limit_denominator(1_000_000_000)
    # Exact integer test of lines >= threshold * n, free of float rounding at the boundary.
    reaches = F.col("lines") * F.lit(share.denominator) >= F.lit(share.numerator * n)
    return per_sub.where(reaches).select(
        key, "lines", (F.col("lines") / F.lit(n)).cast("double").alias("share"), "total"
    )


def unknown_prefixes(records: DataFrame, areas: DataFrame, key: str = "msisdn") -> DataFrame:
    """``(prefix, lines, subscribers, total)`` for prefixes absent from the ``areas`` table.

    Per-subscriber sums come first; the anti-join with the (size-checked,
    broadcast) dictionary then runs on subscribers, not on lines.
    """
    per_sub = records.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), wide_sum("up").alias("up"), wide_sum("down").alias("down")
    ).withColumn("prefix", number_prefix(key))
    unknown = join_lookup(per_sub, areas.select("prefix").distinct(), on="prefix", how="left_anti")
    return unknown.groupBy("prefix").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("subscribers"),
        as_long(wide_sum("up") + wide_sum("down")).alias("total"),
    )


def total_quantiles(records: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000, key: str = "msisdn") -> DataFrame:
    """``(area, p50, p90, p99)`` approximate quantiles of per-subscriber totals per area.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    memory stays bounded however large an area is; rank error is about
    ``1/accuracy`` of the group size, and each result is an actual total.
    """
    totals = assign_area(traffic_totals(records, key), key)
    q = totals.groupBy("area").agg(F.percentile_approx("total", list(probs), accuracy).alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return q.select("area", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_subscribers_by_area(records: DataFrame, rsd: float = 0.01, key: str = "msisdn") -> DataFrame:
    """``(area, subscribers)``: HyperLogLog++ estimate of distinct subscribers per area."""
    labelled = records.select(key, home_area(key).alias("area"))
    return labelled.groupBy("area").agg(F.approx_count_distinct(key, rsd).cast("double").alias("subscribers"))
