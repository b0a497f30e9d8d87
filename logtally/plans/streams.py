"""Streaming and incremental queries over the landed tables.

Each query streams a table of the folder with a fresh checkpoint, runs until
it has caught up with everything landed, and returns the table it keeps.
Run again with the same checkpoint, a job only processes what landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.corpus import WORD_COUNT_SQL
from logtally.plans.events import EVENT_COUNT_SQL, EVENT_INGEST_TYPED_SQL
from logtally.plans.traffic import TRAFFIC_TOTALS_DEDUP_SQL, VALID_FLOW_CTE
from logtally.session import scratch_path
from logtally.sources.tables import read_table
from logtally.streaming import jobs as J
from logtally.streaming.incremental import load_tree_increment, read_tree_table
from logtally.streaming.silence import read_silences, watch_silence
from logtally.streaming.sources import stream_table

# Files listed in the delivery manifest, in DuckDB terms.
_LISTED_CTE = """
, listed AS (SELECT DISTINCT src_file FROM landed_files)
"""
# After the whole table has streamed, the kept tables equal the batch answers.
WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL
EVENT_COUNT_STREAM_SQL = EVENT_COUNT_SQL
TRAFFIC_TOTALS_STREAM_SQL = TRAFFIC_TOTALS_DEDUP_SQL
EVENT_INGEST_STREAM_SQL = EVENT_INGEST_TYPED_SQL
FLOW_FILE_STREAM_INGEST_SQL = VALID_FLOW_CTE + _LISTED_CTE + """
SELECT l.src_file, l.line_no, l.msisdn, l.up, l.down FROM landed l JOIN listed USING (src_file)
"""
FILE_TREE_INCREMENTAL_LOAD_SQL = """
SELECT path, modified_at, length, content FROM file_store
WHERE length > 0 AND NOT (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_'))
"""
TRAFFIC_TOTALS_INCREMENTAL_SQL = VALID_FLOW_CTE + _LISTED_CTE + """
SELECT msisdn, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total, count(*) AS lines
FROM landed l JOIN listed USING (src_file) GROUP BY msisdn
"""
GATEWAY_SILENCE_ALARM_STREAM_SQL = """
WITH landed AS (SELECT DISTINCT collector, landed_at FROM landed_files WHERE landed_at IS NOT NULL), steps AS (
  SELECT collector, landed_at AS last_landed, lead(landed_at) OVER (PARTITION BY collector ORDER BY landed_at) AS resumed_at FROM landed
)
SELECT collector, last_landed, last_landed + INTERVAL 6 HOUR AS alarm_at, resumed_at FROM steps
WHERE coalesce(resumed_at, (SELECT max(landed_at) FROM landed)) > last_landed + INTERVAL 6 HOUR
"""


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over corpus lines read as a stream."""
    out, ckpt = _paths(spark, "word_count_stream")
    J.run_until_caught_up(J.word_counts(stream_table(spark, folder, "corpus_lines"), out, ckpt))
    return J.read_counts(spark, out, "word")


def event_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running leading-word event counts over the application log read as a stream."""
    out, ckpt = _paths(spark, "event_count_stream")
    J.run_until_caught_up(J.event_counts(stream_table(spark, folder, "event_log"), out, ckpt))
    return J.read_counts(spark, out, "event")


def traffic_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-subscriber totals over the traffic log read as a stream, each landed line once."""
    out, ckpt = _paths(spark, "traffic_totals_stream")
    J.run_until_caught_up(J.traffic_totals(stream_table(spark, folder, "flow_log"), f"{out}/totals", f"{out}/quarantine", ckpt))
    return J.read_traffic_totals(spark, f"{out}/totals")


def event_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from the application log read as a stream, exactly once per landed line."""
    out, ckpt = _paths(spark, "event_ingest_stream")
    J.run_until_caught_up(J.ingest_events(stream_table(spark, folder, "event_log"), out, ckpt))
    return J.read_batches(spark, out, "typed", ["src_file", "line_no", "event", "ts", "host"])


def flow_file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed traffic rows of each file as its delivery arrives in the manifest stream, exactly once per line."""
    out, ckpt = _paths(spark, "flow_file_stream_ingest")
    deliveries = stream_table(spark, folder, "landed_files")
    J.run_until_caught_up(J.ingest_landed_files(deliveries, lambda: read_table(spark, folder, "flow_log"), out, ckpt))
    return J.read_batches(spark, out, "typed", ["src_file", "line_no", "msisdn", "up", "down"])


def traffic_totals_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber totals merged delivery by delivery from the manifest stream, each line once."""
    out, ckpt = _paths(spark, "traffic_totals_incremental")
    deliveries = stream_table(spark, folder, "landed_files")
    J.run_until_caught_up(J.merge_landed_totals(deliveries, lambda: read_table(spark, folder, "flow_log"), f"{out}/totals", f"{out}/applied", ckpt))
    return J.read_traffic_totals(spark, f"{out}/totals")


def traffic_hourly_stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-area traffic emitted as files land, each hour closed two hours after newer hours arrive."""
    out, ckpt = _paths(spark, "traffic_hourly_stream_watermark")
    summaries_path = f"{out}/file_summaries"
    J.file_summaries(read_table(spark, folder, "flow_log")).write.parquet(summaries_path)
    summaries = spark.read.parquet(summaries_path)
    deliveries = stream_table(spark, folder, "landed_files")
    J.run_until_caught_up(J.hourly_area_traffic(deliveries, summaries, f"{out}/hourly", ckpt))
    return spark.read.parquet(f"{out}/hourly")


def event_count_windowed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts per one-hour window of event time, emitted once the watermark passes."""
    out, ckpt = _paths(spark, "event_count_windowed_stream")
    J.run_until_caught_up(J.windowed_event_counts(stream_table(spark, folder, "event_log"), out, ckpt))
    return spark.read.parquet(out).select("window_start", "window_end", "event", "n")


def file_tree_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The file tree kept current by incremental loads; a second run finds nothing new."""
    table = scratch_path(spark, "file_tree_incremental_load")
    files = read_table(spark, folder, "file_store")
    load_tree_increment(spark, files, table)
    load_tree_increment(spark, files, table)
    return read_tree_table(spark, table)


def gateway_silence_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than six hours without a landing of a gateway, found while other gateways go on."""
    out, ckpt = _paths(spark, "gateway_silence_alarm_stream")
    J.run_until_caught_up(watch_silence(stream_table(spark, folder, "landed_files"), out, ckpt))
    return read_silences(spark, out)
