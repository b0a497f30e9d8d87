"""Queries over the traffic log (``flow_log``: src_file, line_no, line ``MSISDN UP DOWN [extra]``).

Two families exist.  The *strict report jobs* validate every line and fail on
the first malformed one, counting every row, repeats and re-delivered files
included.  The *landed-line* queries skip malformed lines and count each
landed line ``(src_file, line_no)`` once, so a file delivered twice adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.areas import home_area
from logtally.operators import records as R
from logtally.operators import segments
from logtally.operators import traffic as TR
from logtally.session import scratch_path
from logtally.sinks import tables
from logtally.sinks import text as sinks
from logtally.sources.tables import read_table

# Valid traffic lines in DuckDB terms, for checking the Spark queries against DuckDB.
VALID_FLOW_CTE = """
WITH parsed AS (
  SELECT src_file, line_no, line, string_split(line, ' ') AS f FROM flow_log
), typed AS (
  SELECT src_file, line_no, f[1] AS msisdn,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS down
  FROM parsed WHERE len(f) >= 3
), valid AS (
  SELECT * FROM typed WHERE up IS NOT NULL AND down IS NOT NULL
), landed AS (
  SELECT DISTINCT src_file, line_no, msisdn, up, down FROM valid
), areas AS (
  SELECT *, CASE substr(msisdn, 1, 3) WHEN '186' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
            WHEN '183' THEN 3 ELSE 5 END AS area FROM landed
)
"""

# The same over the checked log, in which every line is valid and counts.
_CHECKED_CTE = VALID_FLOW_CTE.replace("flow_log", "flow_checked").replace("SELECT DISTINCT src_file", "SELECT src_file")
PARSE_TRAFFIC_STRICT_SQL = _CHECKED_CTE + "SELECT msisdn, up, down FROM landed"
TRAFFIC_REPORT_SQL = _CHECKED_CTE + """
SELECT msisdn, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total FROM landed GROUP BY msisdn
"""
TRAFFIC_BY_AREA_REPORT_SQL = _CHECKED_CTE + """
SELECT area::INTEGER AS area, msisdn, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM areas GROUP BY area, msisdn
"""

ASSIGN_AREA_SQL = VALID_FLOW_CTE + """
SELECT DISTINCT msisdn, CASE substr(msisdn, 1, 3) WHEN '186' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
       WHEN '183' THEN 3 ELSE 5 END::INTEGER AS area FROM valid
"""
TRAFFIC_RECORD_EXPORT_SQL = VALID_FLOW_CTE + r"""
SELECT concat_ws(chr(9), msisdn, up, down, up + down) AS line FROM landed
WHERE TRY_CAST(up::HUGEINT + down AS BIGINT) IS NOT NULL AND NOT regexp_matches(msisdn, '[\r\n]')
"""
FLOW_INGEST_TYPED_SQL = VALID_FLOW_CTE + "SELECT src_file, line_no, msisdn, up, down FROM landed"
FLOW_QUARANTINE_REPORT_SQL = """
WITH parsed AS (
  SELECT DISTINCT src_file, line_no, line, string_split(line, ' ') AS f FROM flow_log
), judged AS (
  SELECT src_file, line_no, line,
    CASE WHEN line IS NULL THEN 'null'
         WHEN len(f) < 3 THEN 'fields'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'up'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) THEN 'down'
    END AS reason
  FROM parsed
)
SELECT src_file, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""
TRAFFIC_TOTALS_DEDUP_SQL = VALID_FLOW_CTE + """
SELECT msisdn, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total,
       count(*) AS lines
FROM landed GROUP BY msisdn
"""
TRAFFIC_TOTALS_BY_AREA_DEDUP_SQL = VALID_FLOW_CTE + """
SELECT area::INTEGER AS area, msisdn, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down,
       (sum(up) + sum(down))::BIGINT AS total
FROM areas GROUP BY area, msisdn
"""
TRAFFIC_TOTALS_BY_AREA_TABLE_SQL = VALID_FLOW_CTE + """
SELECT l.msisdn, coalesce(a.area, 5)::INTEGER AS area, a.area_name,
       sum(l.up)::BIGINT AS up, sum(l.down)::BIGINT AS down, (sum(l.up) + sum(l.down))::BIGINT AS total
FROM landed l LEFT JOIN area_codes a ON length(l.msisdn) >= 3 AND substr(l.msisdn, 1, 3) = a.prefix
GROUP BY l.msisdn, a.area, a.area_name
"""
AREA_SUMMARY_SQL = VALID_FLOW_CTE + """
SELECT area::INTEGER AS area, count(DISTINCT msisdn) AS subscribers, count(*) AS lines,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM areas GROUP BY area
"""
TOP_SUBSCRIBERS_BY_AREA_SQL = VALID_FLOW_CTE + """
, totals AS (
  SELECT area, msisdn, (sum(up) + sum(down))::BIGINT AS total FROM areas GROUP BY area, msisdn
), ranked AS (
  SELECT area, row_number() OVER (PARTITION BY area ORDER BY total DESC, msisdn) AS rank, msisdn, total FROM totals
)
SELECT area::INTEGER AS area, rank::INTEGER AS rank, msisdn, total FROM ranked WHERE rank <= 10
"""
HOT_SUBSCRIBER_REPORT_SQL = VALID_FLOW_CTE + """
, per AS (
  SELECT msisdn, count(*) AS lines, (sum(up) + sum(down))::BIGINT AS total FROM landed GROUP BY msisdn
), n AS (SELECT sum(lines) AS n FROM per)
SELECT msisdn, lines, lines / n AS share, total FROM per, n WHERE lines >= 0.005 * n
"""
UNKNOWN_PREFIX_REPORT_SQL = VALID_FLOW_CTE + """
SELECT substr(msisdn, 1, 3) AS prefix, count(*) AS lines, count(DISTINCT msisdn) AS subscribers,
       (sum(up) + sum(down))::BIGINT AS total
FROM landed WHERE substr(msisdn, 1, 3) NOT IN (SELECT prefix FROM area_codes)
GROUP BY substr(msisdn, 1, 3)
"""

TYPED_COLS = ["src_file", "line_no", "msisdn", "up", "down"]


def _flow(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_log")


def landed_traffic(flow: DataFrame) -> DataFrame:
    """Valid traffic rows, one per landed line: ``src_file, line_no, msisdn, up, down``.

    Invalid lines are dropped before the de-duplicating exchange, and the raw
    line is not carried through it.
    """
    return R.dedupe_lines(R.valid_only(R.parse_traffic(flow)))


def parse_traffic_strict(spark: SparkSession, folder: str) -> DataFrame:
    """All traffic lines as ``(msisdn, up, down)``, failing on any malformed line."""
    return R.strict_traffic_records(read_table(spark, folder, "flow_checked"))


def assign_area(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber of a valid traffic line with its home area by the built-in mapping."""
    subs = R.valid_only(R.parse_traffic(_flow(spark, folder))).select("msisdn").distinct()
    return subs.select("msisdn", home_area("msisdn").alias("area"))


def _totals_report(spark: SparkSession, folder: str, name: str, value_sep: str) -> DataFrame:
    totals = TR.traffic_totals(R.strict_traffic_records(read_table(spark, folder, "flow_checked")))
    out = scratch_path(spark, name)
    sinks.write_sharded(totals, out, "msisdn", ["up", "down", "total"], num_shards=1, value_sep=value_sep, mode="overwrite")
    back = sinks.read_records(spark, out, ["up", "down", "total"], value_sep)
    return back.select(
        F.col("key").alias("msisdn"), *[F.col(c).cast("bigint").alias(c) for c in ("up", "down", "total")]
    )


def traffic_report_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber sums written as one ``msisdn TAB up TAB down TAB total`` file sorted by msisdn."""
    return _totals_report(spark, folder, "traffic_report_tab", "\t")


def traffic_report_space(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber sums written as one ``msisdn TAB up down total`` file sorted by msisdn."""
    return _totals_report(spark, folder, "traffic_report_space", " ")


def traffic_by_area_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber sums written as one key-sorted ``msisdn TAB up down total`` output per home area."""
    totals = TR.traffic_totals_by_area(R.strict_traffic_records(read_table(spark, folder, "flow_checked")))
    out = scratch_path(spark, "traffic_by_area_report")
    sinks.write_by_area(totals, out, "msisdn", ["up", "down", "total"], value_sep=" ", mode="overwrite")
    back = sinks.read_by_area(spark, out, ["up", "down", "total"], " ")
    return back.select(
        F.col("area").cast("int").alias("area"),
        F.col("key").alias("msisdn"),
        *[F.col(c).cast("bigint").alias(c) for c in ("up", "down", "total")],
    )


def flow_ingest_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated traffic table; malformed lines go to a quarantine table beside it."""
    parsed = R.parse_traffic(_flow(spark, folder))
    narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    out = scratch_path(spark, "flow_ingest_typed")
    tables.write_typed_and_quarantine(R.dedupe_lines(narrow), out, TYPED_COLS)
    return tables.read_typed(spark, out, TYPED_COLS)


def flow_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each malformed traffic line once, with the reason it was rejected."""
    parsed = R.parse_traffic(_flow(spark, folder))
    return R.quarantined(R.dedupe_lines(parsed.where(F.col("reason").isNotNull())))


def traffic_totals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber up, down, total and lines over valid landed lines, each counted once."""
    return TR.traffic_totals(landed_traffic(_flow(spark, folder)), with_lines=True)


def traffic_totals_by_area_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber totals over valid landed lines, labelled with the built-in home area."""
    return TR.traffic_totals_by_area(landed_traffic(_flow(spark, folder)))


def traffic_totals_by_area_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber totals labelled by looking the prefix up in the ``area_codes`` table."""
    totals = TR.traffic_totals(landed_traffic(_flow(spark, folder)))
    labelled = TR.assign_area(totals, areas=read_table(spark, folder, "area_codes"))
    return labelled.select("msisdn", "area", "area_name", "up", "down", "total")


def area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per home area: subscribers, lines, up, down and total."""
    return TR.area_summary(landed_traffic(_flow(spark, folder)))


def top_subscribers_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subscribers with the most total traffic in each home area."""
    return TR.top_subscribers_by_area(landed_traffic(_flow(spark, folder)), k=10)


def hot_subscriber_report(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers carrying at least 0.5% of all valid landed lines."""
    return TR.hot_subscribers(landed_traffic(_flow(spark, folder)), threshold=0.005)


def unknown_prefix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number prefixes missing from the ``area_codes`` table, with their lines, subscribers and bytes."""
    return TR.unknown_prefixes(landed_traffic(_flow(spark, folder)), read_table(spark, folder, "area_codes"))


def approx_distinct_subscribers_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers per home area (HyperLogLog++)."""
    valid = R.valid_only(R.parse_traffic(_flow(spark, folder)))
    return TR.approx_subscribers_by_area(valid)


def approx_subscriber_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-subscriber totals in each area."""
    return TR.total_quantiles(landed_traffic(_flow(spark, folder)))


def subscriber_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Usage segments of subscribers by k-means over log-scaled upload and download volumes."""
    totals = TR.traffic_totals(landed_traffic(_flow(spark, folder)), with_lines=True)
    return segments.usage_segments(totals)


def traffic_record_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid traffic record once per landed line, written as ``msisdn TAB up TAB down TAB total`` text; returns the lines."""
    valid = R.dedupe_lines(R.valid_only(R.parse_traffic(read_table(spark, folder, "flow_log"))))
    out = scratch_path(spark, "traffic_record_export")
    sinks.write_records(TR.record_totals(valid), out, "msisdn", ["up", "down", "total"], mode="overwrite")
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))
