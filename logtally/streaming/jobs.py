"""Streaming jobs: running counts and totals, exactly-once ingestion, watermarked windows.

Each job takes a streaming DataFrame (see ``logtally.streaming.sources``),
an output folder and a checkpoint folder, starts a streaming query and
returns it.  ``run_until_caught_up`` drives a query over all
input available now, which is how scheduled (rather than always-on)
deployments run them.

State kept by the jobs:

* running counts and traffic totals keep none: each micro-batch writes its own
  sums, which ``read_counts`` and ``read_traffic_totals`` add up;
* de-duplication of landed lines without an event-time watermark keeps one
  entry per ``(src_file, line_no)``; use the RocksDB state store provider for
  large inputs;
* de-duplication of deliveries keeps one entry per file.

A manifest may name a file before its lines can be read.  The jobs that follow
the manifest note such files and stream their own notes back in, so the next
run looks for the lines again, whether or not anything else was delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.areas import home_area
from logtally.functions.numbers import as_long, exact_sum, wide_sum
from logtally.operators import records as R
from logtally.operators import text as T
from logtally.operators.landing import lines_of_files
from logtally.sinks import tables
from logtally.streaming.sources import stream_folder

_TRAFFIC_SUMS = "msisdn string, up decimal(38,0), down decimal(38,0), lines bigint"
# How often an always-on job looks for new files and for lines that were missing.
LOOK_AGAIN = "1 minute"


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all input available when it started; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def _persisted(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch sink on the persisted batch, so several writes do not recompute the stream."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _start(
    df: DataFrame,
    checkpoint: str,
    mode: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    once: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").option("path", path).start()


def running_counts(stream: DataFrame, key: str, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Rows per ``key``, every row counted; ``read_counts`` returns them.

    Each micro-batch writes only the counts of its own rows, as the version
    of its id, so a replayed batch rewrites them instead of counting twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.write_version(batch.groupBy(key).agg(F.count(F.lit(1)).alias("n")), table_path, batch_id)

    return _start(stream, checkpoint, "append", sink, once=once)


def read_counts(spark: SparkSession, table_path: str, key: str) -> DataFrame:
    """``(key, n)`` over all micro-batches that ``running_counts`` has committed."""
    counts = tables.read_batch_sums(spark, table_path, f"{key} string, n bigint")
    return counts.groupBy(key).agg(F.sum("n").alias("n"))


def _write_traffic_sums(valid: DataFrame, table_path: str, batch_id: int) -> None:
    """The sums of one micro-batch, wide enough that only the final totals have to fit 64 bits."""
    sums = valid.groupBy("msisdn").agg(wide_sum("up").alias("up"), wide_sum("down").alias("down"), F.count(F.lit(1)).alias("lines"))
    tables.write_version(sums, table_path, batch_id)


def read_traffic_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``msisdn, up, down, total, lines`` over all micro-batches committed so far."""
    up, down = wide_sum("up"), wide_sum("down")
    return tables.read_batch_sums(spark, table_path, _TRAFFIC_SUMS).groupBy("msisdn").agg(
        as_long(up, "sum of up").alias("up"),
        as_long(down, "sum of down").alias("down"),
        as_long(up + down, "sum of up and down").alias("total"),
        F.sum("lines").alias("lines"),
    )


def word_counts(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running word counts over a stream of text lines."""
    return running_counts(T.tokenize(lines, keep=()), "word", table_path, checkpoint, once)


def event_counts(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running leading-word event counts over a stream of log lines, every row counted."""
    return running_counts(T.extract_event(lines, keep=()), "event", table_path, checkpoint, once)


def traffic_totals(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running per-subscriber totals over a stream of traffic lines, each landed line counted once.

    Parsed lines are de-duplicated on ``(src_file, line_no)`` in the
    stream's state (so a file delivered again later adds nothing).  Each
    micro-batch then writes its malformed lines to its own quarantine folder
    and its per-subscriber sums to the totals table; both outputs are keyed by
    the batch id, so a replayed batch rewrites them instead of counting twice.
    """
    parsed = R.parse_traffic(lines)
    narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    deduped = narrow.dropDuplicates(["src_file", "line_no"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        _write_traffic_sums(batch.where(F.col("reason").isNull()), table_path, batch_id)

    return _start(deduped, checkpoint, "append", _persisted(sink), once=once)


def _write_batch(parsed: DataFrame, out: str, batch_id: int, typed_cols: list[str]) -> None:
    tables.write_typed_and_quarantine(parsed, f"{out}/batch={batch_id}", typed_cols)


def ingest_events(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Typed events and quarantined lines, exactly once per ``(src_file, line_no)``.

    Each micro-batch is written to its own ``batch=<id>`` folder with
    overwrite, so a replayed batch replaces its own output and nothing else.
    """
    parsed = R.parse_events(lines)
    narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    deduped = narrow.dropDuplicates(["src_file", "line_no"])
    cols = ["src_file", "line_no", "event", "ts", "host"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id, cols)

    return _start(deduped, checkpoint, "append", sink, once=once)


def _delivered_files(deliveries: DataFrame, noted: str) -> DataFrame:
    """Names of the files to read: each one's first delivery, and again after every batch that found no lines of it."""
    first = deliveries.dropDuplicates(["src_file"]).select("src_file")
    return first.unionByName(stream_folder(deliveries.sparkSession, f"{noted}/batch=*/landed=false", "src_file string"))


def _landed_lines(files: DataFrame, flow: DataFrame, noted: str, batch_id: int) -> DataFrame:
    """Lines of those files that have any by now; which have is noted first, so that lines landing meanwhile wait too."""
    here = lines_of_files(flow.select("src_file"), files).distinct().withColumn("here", F.lit(True))
    notes = files.distinct().join(here, "src_file", "left").select("src_file", F.col("here").isNotNull().alias("landed"))
    path = f"{noted}/batch={batch_id}"
    notes.write.mode("overwrite").partitionBy("landed").parquet(path)
    landed = files.sparkSession.read.schema("src_file string, landed boolean").parquet(path).where("landed")
    return lines_of_files(flow, landed)


def ingest_landed_files(deliveries: DataFrame, read_flow: Callable[[], DataFrame], out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Typed traffic rows for each newly delivered file, exactly once per line.

    ``deliveries`` is the manifest as a stream; the stream keeps one state
    entry per file, so a second delivery of a file is dropped before any
    line is read.  ``read_flow`` opens the traffic table anew for each batch,
    so files that landed after the job started are seen; a file without lines
    is looked for again in the next run.  A file's lines have to land together.
    Lines of the batch's files are parsed, de-duplicated on
    ``(src_file, line_no)`` and written to the batch's own folder.
    """
    # Spark leaves out folders with an underscore when it reads ``out``.
    noted = f"{out}/_files"
    cols = ["src_file", "line_no", "msisdn", "up", "down"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_traffic(_landed_lines(batch, read_flow(), noted, batch_id))
        narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        _write_batch(R.dedupe_lines(narrow), out, batch_id, cols)

    return _start(_delivered_files(deliveries, noted), checkpoint, "append", _persisted(sink), once=once, every=LOOK_AGAIN)


def merge_landed_totals(deliveries: DataFrame, read_flow: Callable[[], DataFrame], table_path: str, applied_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add each newly delivered file's per-subscriber sums to a totals table.

    Deliveries are de-duplicated per file in the stream's state.  The files of
    a batch are recorded under ``applied_path``, with whether their lines had
    ``landed``; those without lines are looked for again in the next run.  The
    batch's sums are written under its id, so a replayed batch rewrites them
    instead of adding twice.  ``read_traffic_totals`` returns the totals.
    ``read_flow`` opens the traffic table anew for each batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _landed_lines(batch, read_flow(), applied_path, batch_id)
        _write_traffic_sums(R.dedupe_lines(R.valid_only(R.parse_traffic(lines))), table_path, batch_id)

    return _start(_delivered_files(deliveries, applied_path), checkpoint, "append", _persisted(sink), once=once, every=LOOK_AGAIN)


def file_summaries(flow: DataFrame) -> DataFrame:
    """Per (file, area): valid landed lines, up, down and an HLL sketch of the subscribers."""
    valid = R.dedupe_lines(R.valid_only(R.parse_traffic(flow)))
    return valid.withColumn("area", home_area("msisdn")).groupBy("src_file", "area").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
        F.hll_sketch_agg("msisdn").alias("subs"),
    )


def hourly_area_traffic(deliveries: DataFrame, summaries: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours", once: bool = True) -> StreamingQuery:
    """Hourly per-area traffic of landed files, each hour emitted once the watermark passes it.

    The event time of a file is the hour it covers (``period_start``); the
    watermark trails the newest hour seen by ``lateness``.  A file arriving
    for an hour that is already closed is dropped, as is a second delivery of
    a file.  ``summaries`` holds per-file, per-area sums and subscriber
    sketches (``file_summaries``); sketches of one hour are unioned, so the
    subscriber count is an estimate.
    """
    files = (
        deliveries.withWatermark("period_start", lateness)
        .dropDuplicatesWithinWatermark(["src_file"])
        .select("src_file", "period_start")
    )
    joined = files.join(summaries, "src_file", "inner")
    hourly = joined.groupBy(F.window("period_start", "1 hour"), "area").agg(
        F.sum("lines").alias("lines"),
        F.hll_union_agg("subs").alias("subs"),
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
    )
    rows = hourly.select(
        F.col("window.start").alias("period_start"),
        "area",
        "lines",
        F.hll_sketch_estimate("subs").alias("subscribers"),
        "up",
        "down",
    )
    return _start(rows, checkpoint, "append", path=out, once=once)


def windowed_event_counts(lines: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour", once: bool = True) -> StreamingQuery:
    """Valid events per one-hour tumbling window of their own timestamps, emitted when the watermark passes.

    Lines older than the watermark are discarded; repeats of a landed line
    within the watermark are counted once.
    """
    ev = R.valid_only(R.parse_events(lines)).withWatermark("ts", lateness)
    ev = ev.dropDuplicatesWithinWatermark(["src_file", "line_no"])
    counts = ev.groupBy(F.window("ts", "1 hour"), "event").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event", "n"
    )
    return _start(rows, checkpoint, "append", path=out, once=once)


def read_batches(spark: SparkSession, out: str, kind: str, cols: list[str]) -> DataFrame:
    """Rows of one kind (``typed`` or ``quarantine``) written by the batch-folder ingest jobs."""
    df = spark.read.parquet(out)
    return df.where(F.col("kind") == F.lit(kind)).select(*cols)
