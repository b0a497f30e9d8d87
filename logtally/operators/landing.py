"""Landing bookkeeping: the delivery manifest matched against the landed lines.

The manifest (``landed_files``) has one row per delivery of a file.  The
file-level facts used here (collector, covered hour) agree across the
deliveries of a file, so they are reduced to one row per file before any
join; that table is small next to the lines and is broadcast when its size
allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.areas import home_area
from logtally.functions.numbers import as_long, exact_sum, wide_sum
from logtally.functions.time import utc_day
from logtally.operators import records as R
from logtally.operators.joins import join_lookup

_HOUR_MICROS = 3_600_000_000
# Lines of a file that one task compares with their neighbours.
_STRETCH_LINES = 10_000
# Most ranges of file names that go into one scan as filters.
MAX_RANGES = 64


def listed_files(manifest: DataFrame) -> DataFrame:
    """One row per listed file: ``src_file, collector, period_start``.

    The deliveries of a file name the same collector and covered hour; the
    smallest of each is taken so that a file stays one row, and joins
    against it never multiply lines, even if two deliveries disagreed.  The
    manifest has one row per delivery, so this aggregate is small.
    """
    return manifest.groupBy("src_file").agg(
        F.min("collector").alias("collector"), F.min("period_start").alias("period_start")
    )


def with_first_delivery(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep only rows of listed files and add ``collector`` and ``period_start`` of each file's lowest ``delivery_id``."""
    first = F.min(F.struct("delivery_id", "collector", "period_start")).alias("first")
    files = manifest.groupBy("src_file").agg(first).select("src_file", "first.collector", "first.period_start")
    return join_lookup(records, files, on="src_file", how="inner")


def traffic_subtotals(records: DataFrame) -> DataFrame:
    """Traffic by home area, UTC day and collector, with the totals over every choice of them.

    ``records`` holds ``msisdn, up, down, collector, period_start``.  In a
    total, null stands for all values together.  A subscriber has one home
    area and is counted in a total at the first of its rows there, so all
    totals are sums over the rows by area, day and collector, which are few.
    """
    keys = ("area", "day", "collector")
    sums = records.groupBy("msisdn", utc_day("period_start").alias("day"), "collector").agg(
        F.count("*").alias("lines"), wide_sum("up").alias("up"), wide_sum("down").alias("down")
    )

    def is_first(*within: str) -> Column:
        rest = [c for c in ("day", "collector") if c not in within]
        return F.row_number().over(Window.partitionBy("msisdn", *within).orderBy(*rest)) == 1

    # By subscriber first: the rows of the other two then lie together already.
    marked = sums.withColumn("first_all", is_first()).withColumn("first_day", is_first("day"))
    marked = marked.withColumn("first_collector", is_first("collector"))
    known = F.col("msisdn").isNotNull()
    cells = marked.groupBy(home_area("msisdn").alias("area"), "day", "collector").agg(
        F.sum("lines").alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
        F.count_if(known).alias("in_both"),
        *(F.count_if(known & F.col(f"first{name}")).alias(f"in{name}") for name in ("_all", "_day", "_collector")),
    )
    every_day, every_collector = (F.grouping(c) == 1 for c in ("day", "collector"))
    subscribers = (
        F.when(every_day & every_collector, F.sum("in_all"))
        .when(every_collector, F.sum("in_day"))
        .when(every_day, F.sum("in_collector"))
        .otherwise(F.sum("in_both"))
    )
    up, down = F.sum("up"), F.sum("down")
    return cells.cube(*keys).agg(
        F.sum("lines").alias("lines"),
        subscribers.alias("subscribers"),
        as_long(up, "sum of up").alias("up"),
        as_long(down, "sum of down").alias("down"),
        as_long(up + down, "sum of up and down").alias("total"),
    )


def late_deliveries(manifest: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Deliveries landing more than ``late_after_s`` seconds after the end of their hour, with ``delay_s``."""
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("period_start") - F.lit(_HOUR_MICROS)) / F.lit(1_000_000)
    ).cast("bigint")
    return manifest.where(F.col("landed_at").isNotNull()).select(
        "delivery_id", "src_file", "collector", "period_start", "landed_at", "attempt", delay.alias("delay_s")
    ).where(F.col("delay_s") > late_after_s)


def lateness_by_collector(manifest: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per collector: ``deliveries``, ``late`` (delay over ``late_after_s``), ``unknown`` (no landing time), ``max_delay_s``."""
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("period_start") - F.lit(_HOUR_MICROS)) / F.lit(1_000_000)
    ).cast("bigint")
    return manifest.groupBy("collector").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(delay > late_after_s, F.lit(1))).alias("late"),
        F.count(F.when(F.col("landed_at").isNull(), F.lit(1))).alias("unknown"),
        F.max(delay).alias("max_delay_s"),
    )


def reconcile(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files present in only one of lines and manifest: ``src_file, status, rows, deliveries``."""
    rows = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"))
    deliveries = manifest.groupBy("src_file").agg(F.count(F.lit(1)).alias("deliveries"))
    both = rows.join(deliveries, "src_file", "full_outer")
    one_sided = both.where(F.col("rows").isNull() | F.col("deliveries").isNull())
    return one_sided.select(
        "src_file",
        F.when(F.col("deliveries").isNull(), F.lit("unlisted")).otherwise(F.lit("no_lines")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def redeliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files delivered two or more times, with their deliveries, landing span, rows and distinct line numbers."""
    multi = (
        manifest.groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("deliveries") >= 2)
    )
    wanted = join_lookup(lines.select("src_file", "line_no"), multi.select("src_file"), on="src_file", how="left_semi")
    per_file = wanted.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    out = multi.join(per_file, "src_file", "left")
    return out.select(
        "src_file",
        "deliveries",
        "first_landed",
        "last_landed",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
    )


def with_file_facts(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep only rows of listed files and add their ``collector`` and ``period_start``."""
    return join_lookup(records, listed_files(manifest), on="src_file", how="inner")


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``src_file`` is in ``files``.

    The smallest and the largest name in each folder go into the scan as
    filters, so Parquet statistics can skip row groups that hold none of them
    (one range for everything when there are over ``MAX_RANGES`` folders).  A
    (size-checked) semi-join then picks the files.
    """
    names = files.select("src_file").distinct()
    ends = F.min("src_file").alias("low"), F.max("src_file").alias("high")
    ranges = names.groupBy(F.regexp_extract("src_file", "^.*/", 0)).agg(*ends).limit(MAX_RANGES + 1).collect()
    if len(ranges) > MAX_RANGES:
        ranges = names.agg(*ends).collect()
    near = [F.col("src_file").between(r.low, r.high) for r in ranges]
    return join_lookup(lines.where(reduce(Column.__or__, near, F.lit(False))), names, on="src_file", how="left_semi")


def delivery_gaps(manifest: DataFrame) -> DataFrame:
    """``(collector, gap_start, gap_end, hours)``: unbroken runs of hours for which a collector delivered nothing.

    The hours looked at run from the first to the last one that any collector
    covers, so a collector that started late or fell silent has a gap there.
    """
    first, last = (manifest.select(end("period_start")).scalar() for end in (F.min, F.max))
    hour = F.expr("INTERVAL 1 HOUR")
    covered = manifest.select("collector", "period_start").distinct()
    own = Window.partitionBy("collector").orderBy("period_start")
    edges = covered.select(
        "collector",
        "period_start",
        F.coalesce(F.lag("period_start").over(own) + hour, first).alias("since"),
        F.lead("period_start").over(own).isNull().alias("is_last"),
    )
    before = F.struct(F.col("since").alias("gap_start"), F.col("period_start").alias("gap_end"))
    after = F.struct((F.col("period_start") + hour).alias("gap_start"), (last + hour).alias("gap_end"))
    gaps = edges.select("collector", F.explode(F.array(before, F.when(F.col("is_last"), after))).alias("gap")).select("collector", "gap.*")
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return gaps.where(F.col("gap_start") < F.col("gap_end")).withColumn("hours", (seconds / 3600).cast("bigint"))


def resent_records(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per collector its valid ``lines``, those equal to the line just before (``resent``) and the bytes of both.

    Files are cut into stretches of lines, so a long file is spread over many
    tasks; the last line of a stretch also goes to the next one.
    """
    landed = R.dedupe_lines(lines.select("src_file", "line_no", "line"))
    own, following = (F.floor((F.col("line_no") + step) / _STRETCH_LINES) for step in (0, 1))
    placed = landed.withColumn("stretch", F.explode(F.array_distinct(F.array(own, following))))
    order = Window.partitionBy("src_file", "stretch").orderBy("line_no")
    repeats = (F.lag("line_no").over(order) == F.col("line_no") - 1) & (F.lag("line").over(order) == F.col("line"))
    marked = placed.withColumn("resent", F.coalesce(repeats, F.lit(False))).where(F.col("stretch") == own)
    valid = R.valid_only(R.parse_traffic(marked, keep=("src_file", "resent")))
    per_file = valid.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("resent").alias("resent"),
        (wide_sum("up") + wide_sum("down")).alias("total"),
        (wide_sum(F.when(F.col("resent"), F.col("up"))) + wide_sum(F.when(F.col("resent"), F.col("down")))).alias("resent_total"),
    )
    return with_file_facts(per_file, manifest).groupBy("collector").agg(
        F.sum("lines").alias("lines"),
        F.sum("resent").alias("resent"),
        exact_sum("total").alias("total"),
        F.coalesce(exact_sum("resent_total"), F.lit(0)).cast("bigint").alias("resent_total"),
    )


def quota_crossings(records: DataFrame, quota: int) -> DataFrame:
    """``(msisdn, crossed_at, running_total)``: the first hour by whose end a subscriber's bytes reach ``quota``.

    Lines are summed per subscriber and hour first, so the running total of
    even the busiest subscriber goes over one row per hour.
    """
    hourly = records.groupBy("msisdn", "period_start").agg((wide_sum("up") + wide_sum("down")).alias("bytes"))
    so_far = Window.partitionBy("msisdn").orderBy("period_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hourly.withColumn("running_total", F.sum("bytes").over(so_far)).where(F.col("running_total") >= quota)
    first = running.groupBy("msisdn").agg(F.min(F.struct("period_start", "running_total")).alias("first"))
    return first.select(
        "msisdn", F.col("first.period_start").alias("crossed_at"), as_long(F.col("first.running_total")).alias("running_total")
    )


def collector_volume(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per (collector, UTC day of the covered hour): files, deliveries, valid lines, bad lines and bytes.

    ``parsed`` is the parsed traffic (with ``reason``) already reduced to one
    row per landed line.
    """
    files = listed_files(manifest).withColumn("day", utc_day("period_start"))
    per_day = (
        manifest.withColumn("day", utc_day("period_start"))
        .groupBy("collector", "day")
        .agg(F.count_distinct("src_file").alias("files"), F.count(F.lit(1)).alias("deliveries"))
    )
    ok = F.col("reason").isNull()
    per_file = parsed.groupBy("src_file").agg(
        F.count(F.when(ok, F.lit(1))).alias("lines"),
        F.count(F.when(~ok, F.lit(1))).alias("bad_lines"),
        wide_sum(F.when(ok, F.col("up"))).alias("up"),
        wide_sum(F.when(ok, F.col("down"))).alias("down"),
    )
    per_file = join_lookup(per_file, files.select("src_file", "collector", "day"), on="src_file", how="inner")
    sums = per_file.groupBy("collector", "day").agg(
        F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad_lines"),
        exact_sum("up").alias("up"), exact_sum("down").alias("down"),
    )
    out = per_day.join(sums, ["collector", "day"], "left")
    return out.select(
        "collector",
        "day",
        "files",
        "deliveries",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
        F.coalesce(F.col("up") + F.col("down"), F.lit(0)).cast("bigint").alias("total"),
    )
