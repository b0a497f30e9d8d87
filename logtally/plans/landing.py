"""Queries joining the traffic log with its delivery manifest (``landed_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.areas import home_area
from logtally.functions.numbers import exact_sum, wide_sum
from logtally.functions.time import utc_day
from logtally.operators import billing, gateway_history
from logtally.operators import landing as L
from logtally.operators import period_summaries as P
from logtally.operators import records as R
from logtally.plans.traffic import VALID_FLOW_CTE
from logtally.session import checkpoint_root, scratch_path
from logtally.sources.tables import read_table

LATE_FILE_REPORT_SQL = """
SELECT delivery_id, src_file, collector, period_start, landed_at, attempt,
       floor((epoch_us(landed_at) - epoch_us(period_start) - 3600000000) / 1000000)::BIGINT AS delay_s
FROM landed_files
WHERE landed_at IS NOT NULL
  AND floor((epoch_us(landed_at) - epoch_us(period_start) - 3600000000) / 1000000) > 3600
"""
MANIFEST_RECONCILIATION_SQL = """
WITH r AS (SELECT src_file, count(*) AS rows FROM flow_log GROUP BY src_file),
     d AS (SELECT src_file, count(*) AS deliveries FROM landed_files GROUP BY src_file)
SELECT coalesce(r.src_file, d.src_file) AS src_file,
       CASE WHEN d.src_file IS NULL THEN 'unlisted' ELSE 'no_lines' END AS status,
       coalesce(r.rows, 0) AS rows, coalesce(d.deliveries, 0) AS deliveries
FROM r FULL OUTER JOIN d ON r.src_file = d.src_file
WHERE r.src_file IS NULL OR d.src_file IS NULL
"""
REDELIVERY_REPORT_SQL = """
WITH m AS (SELECT src_file, count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed
           FROM landed_files GROUP BY src_file HAVING count(*) >= 2),
     f AS (SELECT src_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines FROM flow_log GROUP BY src_file)
SELECT m.src_file, m.deliveries, m.first_landed, m.last_landed,
       coalesce(f.rows, 0) AS rows, coalesce(f.distinct_lines, 0) AS distinct_lines
FROM m LEFT JOIN f ON m.src_file = f.src_file
"""
_FILES_CTE = """
, files AS (SELECT src_file, min(collector) AS collector, min(period_start) AS period_start
            FROM landed_files GROUP BY src_file)
"""
COLLECTOR_VOLUME_SQL = """
WITH parsed AS (
  SELECT DISTINCT src_file, line_no, line, string_split(line, ' ') AS f FROM flow_log
), judged AS (
  SELECT src_file, line_no,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS up,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS down
  FROM parsed
)""" + _FILES_CTE + """
, per_day AS (
  SELECT collector, CAST(timezone('UTC', period_start) AS DATE) AS day, count(DISTINCT src_file) AS files,
         count(*) AS deliveries
  FROM landed_files GROUP BY 1, 2
), sums AS (
  SELECT fi.collector, CAST(timezone('UTC', fi.period_start) AS DATE) AS day,
         count(*) FILTER (WHERE up IS NOT NULL AND down IS NOT NULL) AS lines,
         count(*) FILTER (WHERE up IS NULL OR down IS NULL) AS bad_lines,
         sum(up) FILTER (WHERE up IS NOT NULL AND down IS NOT NULL) AS up,
         sum(down) FILTER (WHERE up IS NOT NULL AND down IS NOT NULL) AS down
  FROM judged j JOIN files fi ON j.src_file = fi.src_file GROUP BY 1, 2
)
SELECT p.collector, p.day, p.files, p.deliveries, coalesce(s.lines, 0) AS lines,
       coalesce(s.bad_lines, 0) AS bad_lines, coalesce(s.up + s.down, 0)::BIGINT AS total
FROM per_day p LEFT JOIN sums s ON p.collector = s.collector AND p.day = s.day
"""
SUBSCRIBER_FIRST_LAST_SEEN_SQL = VALID_FLOW_CTE + _FILES_CTE + """
SELECT v.msisdn, min(fi.period_start) AS first_hour, max(fi.period_start) AS last_hour,
       count(DISTINCT fi.period_start) AS hours
FROM valid v JOIN files fi ON v.src_file = fi.src_file GROUP BY v.msisdn
"""
TRAFFIC_HOURLY_BY_AREA_SQL = VALID_FLOW_CTE + _FILES_CTE + """
SELECT fi.period_start, a.area::INTEGER AS area, count(*) AS lines, count(DISTINCT a.msisdn) AS subscribers,
       sum(a.up)::BIGINT AS up, sum(a.down)::BIGINT AS down
FROM areas a JOIN files fi ON a.src_file = fi.src_file GROUP BY 1, 2
"""
AREA_HOURLY_ANOMALIES_SQL = VALID_FLOW_CTE + _FILES_CTE + """
, hourly AS (
  SELECT fi.period_start, a.area::INTEGER AS area, sum(a.up + a.down) AS bytes
  FROM areas a JOIN files fi ON a.src_file = fi.src_file GROUP BY 1, 2
), med AS (SELECT area, median(bytes) AS median_bytes FROM hourly GROUP BY area)
, flagged AS (
  SELECT h.period_start, h.area, h.bytes::BIGINT AS bytes, m.median_bytes,
         CASE WHEN m.median_bytes <> 0 THEN h.bytes / m.median_bytes END AS ratio
  FROM hourly h JOIN med m USING (area)
)
SELECT *, CASE WHEN ratio >= 1 THEN 'high' ELSE 'low' END AS direction
FROM flagged WHERE ratio >= 3.0 OR ratio <= 1.0 / 3.0
"""
SUBSCRIBER_DAILY_GROWTH_SQL = VALID_FLOW_CTE + _FILES_CTE + """
, daily AS (
  SELECT CAST(timezone('UTC', fi.period_start) AS DATE) AS day, l.msisdn, (sum(l.up) + sum(l.down))::BIGINT AS total
  FROM landed l JOIN files fi ON l.src_file = fi.src_file GROUP BY 1, 2
)
SELECT d.day, d.msisdn, d.total, p.total AS prev_total,
       coalesce(d.total > 0 AND p.total > 0 AND (d.total >= p.total * 3.0 OR p.total >= d.total * 3.0), false) AS jump
FROM daily d LEFT JOIN daily p ON p.msisdn = d.msisdn AND p.day = d.day - INTERVAL 1 DAY
"""
TRAFFIC_DAILY_UPSERT_SQL = VALID_FLOW_CTE + _FILES_CTE + """
SELECT CAST(timezone('UTC', fi.period_start) AS DATE) AS day, l.msisdn, sum(l.up)::BIGINT AS up,
       sum(l.down)::BIGINT AS down, (sum(l.up) + sum(l.down))::BIGINT AS total, count(*) AS lines
FROM landed l JOIN files fi ON l.src_file = fi.src_file GROUP BY 1, 2
"""


def _flow(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_log")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that landed more than an hour after the end of the hour they cover."""
    return L.late_deliveries(_manifest(spark, folder), 3600)


COLLECTOR_LATENESS_SUMMARY_SQL = """
SELECT collector, count(*) AS deliveries,
       count(*) FILTER (WHERE floor((epoch_us(landed_at) - epoch_us(period_start) - 3600000000) / 1000000) > 3600) AS late,
       count(*) FILTER (WHERE landed_at IS NULL) AS unknown,
       max(floor((epoch_us(landed_at) - epoch_us(period_start) - 3600000000) / 1000000))::BIGINT AS max_delay_s
FROM landed_files GROUP BY collector
"""


def collector_lateness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per collecting gateway: deliveries, deliveries over an hour late, deliveries without a landing time, worst delay."""
    return L.lateness_by_collector(_manifest(spark, folder), 3600)


COLLECTOR_GAP_REPORT_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 HOUR)) AS h FROM landed_files
), missing AS (
  SELECT c.collector, h FROM (SELECT DISTINCT collector FROM landed_files) c, hours
  EXCEPT SELECT collector, period_start FROM landed_files
), runs AS (
  SELECT collector, h, h - to_hours(row_number() OVER (PARTITION BY collector ORDER BY h)) AS run FROM missing
)
SELECT collector, min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours
FROM runs GROUP BY collector, run
"""
RESENT_RECORD_REPORT_SQL = VALID_FLOW_CTE + _FILES_CTE + """
, raw AS (SELECT DISTINCT src_file, line_no, line FROM flow_log)
, again AS (
  SELECT l.src_file, l.line_no FROM raw l
  JOIN raw p ON p.src_file = l.src_file AND p.line_no = l.line_no - 1 AND p.line = l.line
)
SELECT fi.collector, count(*) AS lines, count(a.line_no) AS resent, (sum(l.up) + sum(l.down))::BIGINT AS total,
       coalesce(sum(l.up + l.down) FILTER (WHERE a.line_no IS NOT NULL), 0)::BIGINT AS resent_total
FROM landed l JOIN files fi ON l.src_file = fi.src_file
LEFT JOIN again a ON a.src_file = l.src_file AND a.line_no = l.line_no GROUP BY fi.collector
"""
SUBSCRIBER_QUOTA_CROSSINGS_SQL = VALID_FLOW_CTE + _FILES_CTE + """
, hourly AS (
  SELECT l.msisdn, fi.period_start, sum(l.up) + sum(l.down) AS bytes
  FROM landed l JOIN files fi ON l.src_file = fi.src_file GROUP BY 1, 2
), running AS (
  SELECT msisdn, period_start, sum(bytes) OVER (PARTITION BY msisdn ORDER BY period_start) AS running_total FROM hourly
)
SELECT msisdn, min(period_start) AS crossed_at, arg_min(running_total, period_start)::BIGINT AS running_total
FROM running WHERE running_total >= 1000000 GROUP BY msisdn
"""
_FIRST_DELIVERY_CTE = """
, files AS (
  SELECT src_file, arg_min(collector, delivery_id) AS collector, arg_min(period_start, delivery_id) AS period_start
  FROM landed_files GROUP BY src_file
)
"""
TRAFFIC_SUBTOTALS_SQL = VALID_FLOW_CTE + _FIRST_DELIVERY_CTE + """
, facts AS (
  SELECT a.area::INTEGER AS area, CAST(timezone('UTC', f.period_start) AS DATE) AS day, f.collector, a.msisdn, a.up, a.down
  FROM areas a JOIN files f USING (src_file)
)
SELECT area, day, collector, count(*) AS lines, count(DISTINCT msisdn) AS subscribers, sum(up)::BIGINT AS up,
       sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM facts GROUP BY CUBE (area, day, collector)
"""
TRAFFIC_DAY_CLOSE_SQL = VALID_FLOW_CTE + """
, files AS (
  SELECT src_file, CAST(timezone('UTC', arg_min(period_start, delivery_id)) AS DATE) AS day, min(landed_at) AS landed_at
  FROM landed_files GROUP BY src_file
), booked AS (
  SELECT day, msisdn, up::HUGEINT + down AS bytes, coalesce(timezone('UTC', landed_at) <= day + INTERVAL 30 HOUR, false) AS in_time
  FROM landed JOIN files USING (src_file)
)
SELECT day, msisdn, coalesce(sum(bytes) FILTER (WHERE in_time), 0)::BIGINT AS closed_total,
       coalesce(sum(bytes) FILTER (WHERE NOT in_time), 0)::BIGINT AS correction
FROM booked GROUP BY day, msisdn
"""
SUBSCRIBER_GATEWAY_HISTORY_SQL = VALID_FLOW_CTE + _FIRST_DELIVERY_CTE + """
, counted AS (SELECT msisdn, period_start, collector, count(*) AS n FROM landed JOIN files USING (src_file) GROUP BY ALL),
served AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY msisdn, period_start ORDER BY n DESC, collector) = 1),
changes AS (SELECT * FROM served QUALIFY lag(collector) OVER (PARTITION BY msisdn ORDER BY period_start) IS DISTINCT FROM collector)
SELECT msisdn, collector, period_start AS valid_from, lead(period_start) OVER (PARTITION BY msisdn ORDER BY period_start) AS valid_to FROM changes
"""
# The exact numbers that subscriber_retention estimates.
EXACT_RETENTION_SQL = VALID_FLOW_CTE + _FIRST_DELIVERY_CTE + """
, active AS (SELECT DISTINCT CAST(timezone('UTC', f.period_start) AS DATE) AS day, l.msisdn FROM landed l JOIN files f USING (src_file)),
days AS (SELECT day, count(*) AS n FROM active GROUP BY day),
shared AS (SELECT a.day AS from_day, b.day AS to_day, count(*) AS n FROM active a JOIN active b ON a.msisdn = b.msisdn AND a.day < b.day GROUP BY ALL)
SELECT f.day AS from_day, t.day AS to_day, coalesce(s.n, 0) AS returning, f.n - coalesce(s.n, 0) AS lost, t.n - coalesce(s.n, 0) AS gained
FROM days f JOIN days t ON f.day < t.day LEFT JOIN shared s ON s.from_day = f.day AND s.to_day = t.day
"""


def collector_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per collecting gateway the stretches of hours without a delivered file, silent ends included."""
    return L.delivery_gaps(_manifest(spark, folder))


def resent_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per collecting gateway how many lines and bytes repeat the line just before them."""
    return L.resent_records(_flow(spark, folder), _manifest(spark, folder))


def subscriber_quota_crossings(spark: SparkSession, folder: str, quota: int = 1_000_000) -> DataFrame:
    """The hour in which each subscriber's accumulated bytes first reach the quota."""
    return L.quota_crossings(listed_landed_traffic(spark, folder), quota)


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Files with lines but no manifest entry, and listed files without lines."""
    return L.reconcile(_flow(spark, folder), _manifest(spark, folder))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, with their deliveries and contributed rows."""
    return L.redeliveries(_flow(spark, folder), _manifest(spark, folder))


def collector_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per collecting gateway and covered day: files, deliveries, valid and bad lines, bytes."""
    parsed = R.parse_traffic(_flow(spark, folder)).drop("line", "msisdn")
    return L.collector_volume(R.dedupe_lines(parsed), _manifest(spark, folder))


def listed_landed_traffic(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """Valid traffic lines of listed files, once per landed line, with ``collector`` and ``period_start``.

    With ``days``, only the files that cover one of them are looked for in the log and parsed.
    """
    flow = _flow(spark, folder)
    if days is not None:
        listed = L.listed_files(_manifest(spark, folder))
        flow = L.lines_of_files(flow, listed.where(utc_day("period_start").isin(list(days))))
    valid = R.valid_only(R.parse_traffic(flow))
    return L.with_file_facts(R.dedupe_lines(valid), _manifest(spark, folder))


def subscriber_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: first and last covered hour with valid traffic, and distinct hours."""
    valid = R.valid_only(R.parse_traffic(_flow(spark, folder))).select("src_file", "msisdn")
    seen = L.with_file_facts(valid, _manifest(spark, folder)).select("msisdn", "period_start")
    # Dealt first, so no task looks for repeated hours in a whole input split.
    hours = seen.repartition("msisdn", "period_start").distinct()
    return hours.groupBy("msisdn").agg(
        F.min("period_start").alias("first_hour"),
        F.max("period_start").alias("last_hour"),
        F.count("period_start").alias("hours"),
    )


def traffic_hourly_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per covered hour and home area: lines, distinct subscribers, up and down."""
    lines = listed_landed_traffic(spark, folder)
    per_sub = lines.groupBy("period_start", "msisdn").agg(
        F.count(F.lit(1)).alias("lines"), wide_sum("up").alias("up"), wide_sum("down").alias("down")
    )
    per_area = per_sub.withColumn("area", home_area("msisdn")).groupBy("period_start", "area").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("subscribers"),
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
    )
    return per_area.select("period_start", "area", "lines", "subscribers", "up", "down")


def area_hourly_anomalies(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Covered hours whose bytes in a home area are ``factor`` times above or below that area's median hour.

    The hourly per-area rows are few (hours x areas): they are checkpointed
    once, so the traffic log is read a single time, and the exact median per
    area is cheap.  There are at most six areas, so the medians are broadcast.
    """
    checkpoint_root(spark)
    hourly = traffic_hourly_by_area(spark, folder).select(
        "period_start", "area", (F.col("up") + F.col("down")).alias("bytes")
    ).checkpoint(eager=True)
    medians = hourly.groupBy("area").agg(F.median("bytes").alias("median_bytes"))
    joined = hourly.join(F.broadcast(medians), "area", "inner")
    ratio = F.col("bytes") / F.col("median_bytes")
    flagged = joined.select(
        "period_start",
        "area",
        "bytes",
        "median_bytes",
        F.when(F.col("median_bytes") != 0, ratio).alias("ratio"),
    ).where((F.col("ratio") >= factor) | (F.col("ratio") <= 1.0 / factor))
    return flagged.withColumn("direction", F.when(F.col("ratio") >= 1, F.lit("high")).otherwise(F.lit("low")))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per (UTC day of the covered hour, msisdn): up, down, total and lines."""
    per = lines.groupBy(utc_day("period_start").alias("day"), "msisdn").agg(
        exact_sum("up").alias("up"), exact_sum("down").alias("down"), F.count(F.lit(1)).alias("lines")
    )
    return per.select("day", "msisdn", "up", "down", (F.col("up") + F.col("down")).alias("total"), "lines")


def subscriber_daily_growth(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Per subscriber and covered day: total, the previous calendar day's total and whether it jumped.

    ``jump`` is true when both days are positive and one is at least
    ``factor`` times the other; without traffic on the previous day
    ``prev_total`` is null.  Daily totals come first, so the per-subscriber
    window sees at most one row per day, however busy the subscriber.
    """
    daily = daily_totals(listed_landed_traffic(spark, folder)).select("day", "msisdn", "total")
    w = Window.partitionBy("msisdn").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_total = F.when(F.date_add(prev_day, 1) == F.col("day"), F.lag("total").over(w))
    out = daily.select("day", "msisdn", "total", prev_total.alias("prev_total"))
    both = (F.col("total") > 0) & (F.col("prev_total") > 0)
    jumped = (F.col("total") >= F.col("prev_total") * factor) | (F.col("prev_total") >= F.col("total") * factor)
    return out.withColumn("jump", F.coalesce(both & jumped, F.lit(False)))


def upsert_daily_totals(lines: DataFrame, table_path: str, days: list | None = None) -> None:
    """Write per-day totals into a table partitioned by ``day``, replacing the days processed.

    Dynamic partition overwrite replaces exactly the day partitions present
    in this run's output, so processing a day again, or all days in any
    order, leaves the table unchanged.  Each of the ``days`` asked for gets a
    row without a subscriber as well, so one that has no lines any more loses
    its old rows; ``read_daily_totals`` leaves those rows out.  Rows are range partitioned on
    ``(day, msisdn)`` first, so each task writes into one or two days and a
    busy day is still split over several tasks.
    """
    totals = daily_totals(lines)
    if days is not None:
        asked = lines.sparkSession.createDataFrame([(day,) for day in days], "day date")
        totals = totals.where(F.col("day").isin(list(days))).unionByName(asked, allowMissingColumns=True)
    (
        totals.repartitionByRange("day", "msisdn")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``day, msisdn, up, down, total, lines`` of the table that ``upsert_daily_totals`` keeps."""
    kept = spark.read.parquet(table_path).where("msisdn is not null")
    return kept.select("day", "msisdn", "up", "down", "total", "lines")


def traffic_daily_upsert(spark: SparkSession, folder: str, table: str | None = None, days: list | None = None) -> DataFrame:
    """Per-day, per-subscriber totals kept in a day-partitioned table; returns the table.

    ``table`` is where it is kept (a new folder by default); ``days`` limits the run to those days.
    """
    table = table or scratch_path(spark, "traffic_daily_upsert")
    upsert_daily_totals(listed_landed_traffic(spark, folder, days), table, days)
    return read_daily_totals(spark, table)


def _first_delivered_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid traffic lines of listed files, once per landed line, with the facts of each file's first delivery."""
    valid = R.valid_only(R.parse_traffic(_flow(spark, folder)))
    return L.with_first_delivery(R.dedupe_lines(valid), _manifest(spark, folder))


def traffic_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by home area, day and gateway with every subtotal and the grand total."""
    return L.traffic_subtotals(_first_delivered_traffic(spark, folder))


def subscriber_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For every two days, about how many subscribers came back, were lost and were gained."""
    table = scratch_path(spark, "subscriber_retention")
    valid = R.valid_only(R.parse_traffic(_flow(spark, folder))).select("src_file", "msisdn")
    P.add_active_subscribers(L.with_first_delivery(valid, _manifest(spark, folder)), table)
    return P.compare_days(spark, table)


def record_size_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and gateway the records and the median, 90th and 99th percentile of their bytes, merged from hourly summaries."""
    table = scratch_path(spark, "record_size_quantiles")
    P.add_record_sizes(_first_delivered_traffic(spark, folder), table)
    found = P.record_size_quantiles(spark, table, by=[utc_day("period_start").alias("day"), "collector"])
    return found.select("day", "collector", "records", *(F.col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))))


def traffic_day_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and subscriber the bytes closed for billing at 06:00 of the next day, and the corrections landed later."""
    table = scratch_path(spark, "traffic_day_close")
    valid = R.dedupe_lines(R.valid_only(R.parse_traffic(_flow(spark, folder))))
    billing.close_days(valid, _manifest(spark, folder), table)
    return billing.read_billing(spark, table)


def subscriber_gateway_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which gateway served each subscriber from when to when."""
    table = scratch_path(spark, "subscriber_gateway_history")
    gateway_history.add_landed_files(_first_delivered_traffic(spark, folder), table)
    return gateway_history.read_history(spark, table)
