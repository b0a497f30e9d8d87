"""Queries over the application log (``event_log``: src_file, line_no, line ``EVENT TIMESTAMP HOST user=U ms=N``).

Two rules exist.  The *leading-word* rule (``extract_event`` and the counts
built on it) takes the text before the first space of every row and counts
every row, repeats and re-delivered files included.  The *typed* rule
(``event_ingest_typed`` and what is built on it) also requires a valid
timestamp and counts each landed line ``(src_file, line_no)`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.time import utc_hour
from logtally.operators import records as R
from logtally.operators import sessions, sketches, timelines
from logtally.operators import text as T
from logtally.session import checkpoint_root, scratch_path
from logtally.sinks import tables
from logtally.sinks import text as sinks
from logtally.sources.tables import read_table

_LEADING_EVENT_SQL = "SELECT src_file, line_no, split_part(line, ' ', 1) AS event FROM event_log WHERE strpos(line, ' ') > 1"

EXTRACT_EVENT_SQL = _LEADING_EVENT_SQL
EVENT_COUNT_SQL = f"SELECT event, count(*) AS n FROM ({_LEADING_EVENT_SQL}) GROUP BY event"
EVENT_COUNT_REPORT_SQL = EVENT_COUNT_SQL
EVENT_COUNT_BY_FILE_SQL = f"SELECT src_file, event, count(*) AS n FROM ({_LEADING_EVENT_SQL}) GROUP BY src_file, event"
EVENT_CASE_VARIANTS_SQL = f"""
SELECT lower(event) AS lower_name, list_sort(list(DISTINCT event)) AS spellings, count(*) AS n
FROM ({_LEADING_EVENT_SQL}) GROUP BY lower(event) HAVING count(DISTINCT event) >= 2
"""

# Valid typed events in DuckDB terms.
VALID_EVENTS_CTE = """
WITH parsed AS (
  SELECT DISTINCT src_file, line_no, line, string_split(line, ' ') AS f FROM event_log
), typed AS (
  SELECT src_file, line_no, f[1] AS event,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')
              THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts,
         CASE WHEN len(f) >= 3 THEN f[3] END AS host,
         CASE WHEN len(f) >= 4 AND starts_with(f[4], 'user=') AND length(f[4]) > 5 THEN substr(f[4], 6) END AS usr
  FROM parsed WHERE strpos(line, ' ') > 1
), valid AS (SELECT * FROM typed WHERE ts IS NOT NULL)
"""
EVENT_INGEST_TYPED_SQL = VALID_EVENTS_CTE + "SELECT src_file, line_no, event, ts, host FROM valid"
EVENT_COUNT_HOURLY_SQL = VALID_EVENTS_CTE + "SELECT date_trunc('hour', ts) AS hour, event, count(*) AS n FROM valid GROUP BY 1, 2"
EVENT_FIRST_LAST_SEEN_SQL = VALID_EVENTS_CTE + "SELECT event, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n FROM valid GROUP BY event"
EVENT_USER_SESSIONS_SQL = VALID_EVENTS_CTE + """
, ordered AS (
  SELECT usr, ts, lag(ts) OVER (PARTITION BY usr ORDER BY ts) AS prev FROM valid WHERE usr IS NOT NULL
), flagged AS (
  SELECT usr, ts, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM ordered
), numbered AS (
  SELECT usr, ts, sum(new) OVER (PARTITION BY usr ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM flagged
)
SELECT usr AS "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered GROUP BY usr, run
"""
EVENT_DISTINCT_USERS_SQL = VALID_EVENTS_CTE + "SELECT event, count(*) AS lines, count(DISTINCT usr) AS users FROM valid GROUP BY event"

EVENT_TRANSITIONS_SQL = VALID_EVENTS_CTE + """
, steps AS (
  SELECT event, lead(event) OVER (PARTITION BY usr ORDER BY ts, src_file, line_no) AS next FROM valid WHERE usr IS NOT NULL
)
SELECT event AS from_event, next AS to_event, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM steps WHERE next IS NOT NULL GROUP BY event, next
"""

EVENT_DATA_FRESHNESS_SQL = VALID_EVENTS_CTE + """
, hours AS (
  SELECT landed_at, max(period_start) OVER (ORDER BY landed_at) AS newest_hour FROM landed_files WHERE landed_at IS NOT NULL
), steps AS (SELECT landed_at, max(newest_hour) AS newest_hour FROM hours GROUP BY landed_at)
SELECT v.src_file, v.line_no, v.event, v.ts, s.newest_hour FROM valid v ASOF LEFT JOIN steps s ON v.ts >= s.landed_at
"""
CONCURRENT_USERS_SQL = VALID_EVENTS_CTE + """
, stretches AS (SELECT DISTINCT usr, ts AS s, ts + INTERVAL 30 MINUTE AS e FROM valid WHERE usr IS NOT NULL),
moments AS (SELECT s AS t FROM stretches UNION SELECT date_trunc('hour', s) FROM stretches UNION SELECT date_trunc('hour', e) FROM stretches),
counted AS (
  SELECT m.t, count(DISTINCT x.usr) AS users FROM moments m JOIN stretches x ON x.s <= m.t AND m.t < x.e GROUP BY m.t
), ranked AS (
  SELECT t, users, row_number() OVER (PARTITION BY date_trunc('hour', t) ORDER BY users DESC, t) AS place FROM counted
)
SELECT date_trunc('hour', t) AS hour, users AS peak, t AS peak_at FROM ranked WHERE place = 1
"""

TYPED_COLS = ["src_file", "line_no", "event", "ts", "host"]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def landed_events(log: DataFrame) -> DataFrame:
    """Valid typed events, one per landed line: ``src_file, line_no, event, ts, host, user``."""
    return R.dedupe_lines(R.valid_only(R.parse_events(log)))


def extract_event(spark: SparkSession, folder: str) -> DataFrame:
    """Leading event name of every log row that has one."""
    return T.extract_event(_log(spark, folder))


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per leading event name."""
    return T.event_count(_log(spark, folder))


def event_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts delivered as one ``event TAB n`` file sorted by event; returns the file's rows."""
    counts = T.event_count(_log(spark, folder))
    out = scratch_path(spark, "event_count_report")
    sinks.write_sharded(counts, out, "event", ["n"], num_shards=1, mode="error")
    back = sinks.read_records(spark, out, ["n"])
    return back.select(F.col("key").alias("event"), F.col("n").cast("bigint").alias("n"))


def event_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per log file and leading event name."""
    return T.event_count_by_file(_log(spark, folder))


def event_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Event names written in more than one case form."""
    return T.event_case_variants(_log(spark, folder))


def event_ingest_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events, one row per landed line; malformed lines go to a quarantine table."""
    parsed = R.parse_events(_log(spark, folder))
    narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    out = scratch_path(spark, "event_ingest_typed")
    tables.write_typed_and_quarantine(R.dedupe_lines(narrow), out, TYPED_COLS)
    return tables.read_typed(spark, out, TYPED_COLS)


def event_count_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed lines per UTC hour of their own timestamp and event name."""
    ev = landed_events(_log(spark, folder))
    return ev.groupBy(utc_hour("ts").alias("hour"), "event").agg(F.count(F.lit(1)).alias("n"))


def event_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per event name: first and last timestamp and valid landed lines."""
    ev = landed_events(_log(spark, folder))
    return ev.groupBy("event").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )


def event_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per event name: valid landed lines and exact distinct users."""
    ev = landed_events(_log(spark, folder))
    return ev.groupBy("event").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("user").alias("users"))


def event_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per event name: lines carrying a duration and approximate median, 90th and 99th percentile of ``ms``.

    Each landed line counts once.  ``percentile_approx`` keeps a bounded,
    mergeable summary per event, so a dominant event costs one summary per
    task; each result is an observed duration within about 0.01% of the
    requested rank.
    """
    ev = landed_events(_log(spark, folder)).where(F.col("ms").isNotNull())
    q = ev.groupBy("event").agg(
        F.count(F.lit(1)).alias("lines"), F.percentile_approx("ms", [0.5, 0.9, 0.99], 10_000).alias("q")
    )
    return q.select("event", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def event_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sessions of valid landed events split by more than 30 minutes without activity."""
    return sessions.user_sessions(landed_events(_log(spark, folder)), timeout_s=1800)


def approx_event_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per event name: estimated distinct users (HyperLogLog++), in bounded memory per event."""
    valid = R.valid_only(R.parse_events(_log(spark, folder)))
    return sketches.approx_distinct_by(valid, "event", "user", "users")


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which event follows which for the same user, with its share of all that follow."""
    return sessions.event_transitions(landed_events(_log(spark, folder)))


def event_data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Every application event with the newest hour of traffic data that had landed by then."""
    events = landed_events(_log(spark, folder)).select("src_file", "line_no", "event", "ts")
    return timelines.data_freshness(events, read_table(spark, folder, "landed_files"))


def concurrent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour the most users active at the same moment, each for 30 minutes after an event."""
    return timelines.concurrent_users(landed_events(_log(spark, folder)))


def frequent_event_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of events, of any length, that at least 2% of all users go through."""
    checkpoint_root(spark)
    return sessions.frequent_paths(landed_events(_log(spark, folder)))
