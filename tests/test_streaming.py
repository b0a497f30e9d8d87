"""Streaming jobs stopped and restarted over input that lands in several files.

Each test lands part of a table, runs the job until it has caught up, lands
the rest (sometimes with a second copy of an earlier file), runs the job
again on the same checkpoint, and compares the kept table with the batch
answer stated in SQL.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.plans import corpus as corpus_plans
from logtally.plans import events as event_plans
from logtally.plans import streams as stream_plans
from logtally.plans import traffic as traffic_plans
from logtally.sinks import tables
from logtally.streaming import jobs as J
from logtally.streaming.sources import stream_folder
from tests.oracle import assert_same


def _land(spark, df, landing: str, parts: list[int], n: int, name: str) -> None:
    """Write the rows of buckets ``parts`` (of ``n``) as one Parquet file each into ``landing``."""
    for p in parts:
        piece = df.where(F.pmod(F.hash(*[F.col(c) for c in df.columns[:2]]), F.lit(n)) == p)
        piece.coalesce(1).write.parquet(os.path.join(landing, f"{name}-{p:03d}"))


@pytest.fixture()
def dirs(tmp_dir):
    return {k: os.path.join(tmp_dir, k) for k in ("landing", "out", "ckpt", "quarantine")}


def test_word_counts_restart(spark, sf0001, dirs):
    corpus = spark.read.parquet(os.path.join(sf0001, "corpus_lines.parquet"))
    _land(spark, corpus, dirs["landing"], [0, 1], 4, "corpus")
    stream = stream_folder(spark, dirs["landing"] + "/*", corpus.schema, max_files_per_trigger=1)
    J.run_until_caught_up(J.word_counts(stream, dirs["out"], dirs["ckpt"]))
    _land(spark, corpus, dirs["landing"], [2, 3], 4, "corpus")
    stream = stream_folder(spark, dirs["landing"] + "/*", corpus.schema, max_files_per_trigger=1)
    J.run_until_caught_up(J.word_counts(stream, dirs["out"], dirs["ckpt"]))
    assert len(tables.committed_versions(spark, dirs["out"])) >= 2
    assert_same(J.read_counts(spark, dirs["out"], "word"), sf0001, corpus_plans.WORD_COUNT_SQL)


def test_traffic_totals_restart_with_redelivery(spark, sf0001, dirs):
    flow = spark.read.parquet(os.path.join(sf0001, "flow_log.parquet"))
    _land(spark, flow, dirs["landing"], [0, 1], 3, "flow")
    stream = stream_folder(spark, dirs["landing"] + "/*", flow.schema, max_files_per_trigger=1)
    J.run_until_caught_up(J.traffic_totals(stream, dirs["out"], dirs["quarantine"], dirs["ckpt"]))
    _land(spark, flow, dirs["landing"], [2], 3, "flow")
    _land(spark, flow, dirs["landing"], [1], 3, "flow-again")
    stream = stream_folder(spark, dirs["landing"] + "/*", flow.schema, max_files_per_trigger=1)
    J.run_until_caught_up(J.traffic_totals(stream, dirs["out"], dirs["quarantine"], dirs["ckpt"]))
    got = J.read_traffic_totals(spark, dirs["out"])
    assert_same(got, sf0001, traffic_plans.TRAFFIC_TOTALS_DEDUP_SQL)
    bad = spark.read.parquet(dirs["quarantine"]).select("src_file", "line_no", "line", "reason")
    assert_same(bad, sf0001, traffic_plans.FLOW_QUARANTINE_REPORT_SQL)


def test_event_ingest_restart(spark, sf0001, dirs):
    log = spark.read.parquet(os.path.join(sf0001, "event_log.parquet"))
    _land(spark, log, dirs["landing"], [0], 2, "events")
    stream = stream_folder(spark, dirs["landing"] + "/*", log.schema)
    J.run_until_caught_up(J.ingest_events(stream, dirs["out"], dirs["ckpt"]))
    _land(spark, log, dirs["landing"], [1], 2, "events")
    stream = stream_folder(spark, dirs["landing"] + "/*", log.schema)
    J.run_until_caught_up(J.ingest_events(stream, dirs["out"], dirs["ckpt"]))
    got = J.read_batches(spark, dirs["out"], "typed", ["src_file", "line_no", "event", "ts", "host"])
    assert_same(got, sf0001, event_plans.EVENT_INGEST_TYPED_SQL)


def _manifest_in_landing_order(spark, folder: str, landing: str, chunks: int) -> None:
    manifest = spark.read.parquet(os.path.join(folder, "landed_files.parquet"))
    ordered = manifest.withColumn("_o", F.percent_rank().over(Window.orderBy(F.col("landed_at").asc_nulls_last(), "delivery_id")))
    for i in range(chunks):
        lo, hi = i / chunks, (i + 1) / chunks
        part = ordered.where((F.col("_o") >= lo) & ((F.col("_o") < hi) if i < chunks - 1 else F.lit(True))).drop("_o")
        part.coalesce(1).write.parquet(os.path.join(landing, f"deliveries-{i:03d}"))


def test_landed_file_ingest_and_totals(spark, sf0001, dirs):
    _manifest_in_landing_order(spark, sf0001, dirs["landing"], 4)
    schema = spark.read.parquet(os.path.join(sf0001, "landed_files.parquet")).schema
    flow = spark.read.parquet(os.path.join(sf0001, "flow_log.parquet"))
    for _ in range(2):
        deliveries = stream_folder(spark, dirs["landing"] + "/*", schema, max_files_per_trigger=1)
        J.run_until_caught_up(J.ingest_landed_files(deliveries, lambda: flow, dirs["out"], dirs["ckpt"]))
        deliveries = stream_folder(spark, dirs["landing"] + "/*", schema, max_files_per_trigger=1)
        J.run_until_caught_up(
            J.merge_landed_totals(deliveries, lambda: flow, dirs["quarantine"] + "/totals", dirs["quarantine"] + "/applied", dirs["ckpt"] + "2")
        )
    typed = J.read_batches(spark, dirs["out"], "typed", ["src_file", "line_no", "msisdn", "up", "down"])
    assert_same(typed, sf0001, stream_plans.FLOW_FILE_STREAM_INGEST_SQL)
    totals = J.read_traffic_totals(spark, dirs["quarantine"] + "/totals")
    assert_same(totals.select("msisdn", "up", "down", "total", "lines"), sf0001, stream_plans.TRAFFIC_TOTALS_INCREMENTAL_SQL)


def test_lines_that_land_after_their_delivery_are_read(spark, sf0001, dirs):
    _manifest_in_landing_order(spark, sf0001, dirs["landing"], 2)
    schema = spark.read.parquet(os.path.join(sf0001, "landed_files.parquet")).schema
    flow = spark.read.parquet(os.path.join(sf0001, "flow_log.parquet"))
    early = flow.where(F.crc32("src_file") % 3 > 0)
    # The manifest is complete from the first run on; the last run finds nothing new.
    for lines in (early, flow, flow):
        deliveries = stream_folder(spark, dirs["landing"] + "/*", schema, max_files_per_trigger=1)
        J.run_until_caught_up(
            J.ingest_landed_files(deliveries, lambda: lines, dirs["out"], dirs["ckpt"]),
            J.merge_landed_totals(deliveries, lambda: lines, dirs["quarantine"] + "/totals", dirs["quarantine"] + "/applied", dirs["ckpt"] + "2"),
        )
    typed = J.read_batches(spark, dirs["out"], "typed", ["src_file", "line_no", "msisdn", "up", "down"])
    assert_same(typed, sf0001, stream_plans.FLOW_FILE_STREAM_INGEST_SQL)
    totals = J.read_traffic_totals(spark, dirs["quarantine"] + "/totals")
    assert_same(totals.select("msisdn", "up", "down", "total", "lines"), sf0001, stream_plans.TRAFFIC_TOTALS_INCREMENTAL_SQL)


def test_replayed_batch_rewrites_its_sums(spark, tmp_dir):
    table = os.path.join(tmp_dir, "t")
    assert J.read_counts(spark, table, "k").collect() == []
    tables.write_version(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint"), table, 0)
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n bigint")
    tables.write_version(second, table, 1)
    tables.write_version(second, table, 1)
    assert {r.k: r.n for r in J.read_counts(spark, table, "k").collect()} == {"a": 1, "b": 7, "c": 1}


def test_traffic_totals_fit_although_a_batch_does_not(spark, dirs):
    # Traffic lines made up for the test: the first two alone leave the 64-bit range.
    schema = "src_file string, line_no bigint, line string"
    first = [("f", 1, f"13500000001 {2**63 - 1} 0"), ("f", 2, "13500000001 1 0")]
    for name, rows in (("b0", first), ("b1", [("f", 3, "13500000001 -5 0")])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(dirs["landing"], name))
        stream = stream_folder(spark, dirs["landing"] + "/*", spark.createDataFrame([], schema).schema)
        J.run_until_caught_up(J.traffic_totals(stream, dirs["out"], dirs["quarantine"], dirs["ckpt"]))
    assert [tuple(r) for r in J.read_traffic_totals(spark, dirs["out"]).collect()] == [("13500000001", 2**63 - 5, 0, 2**63 - 5, 3)]


def test_file_tree_incremental_load(spark, tmp_dir):
    import datetime as dt

    from logtally.streaming.incremental import load_tree_increment, read_tree_table

    t0 = dt.datetime(2026, 3, 1)
    schema = "path string, modified_at timestamp, length bigint, content binary"
    step1 = [("/a/x.txt", t0, 1, bytearray(b"x")), ("/a/.h", t0, 1, bytearray(b"h")), ("/a/e.txt", t0, 0, bytearray(b""))]
    step2 = step1 + [("/b/y.log", t0, 2, bytearray(b"yy"))]
    step3 = [("/a/x.txt", t0 + dt.timedelta(hours=1), 2, bytearray(b"x2"))] + step2[1:]
    table = os.path.join(tmp_dir, "tree")
    assert load_tree_increment(spark, spark.createDataFrame(step1, schema), table) == 0
    assert load_tree_increment(spark, spark.createDataFrame(step1, schema), table) is None
    assert load_tree_increment(spark, spark.createDataFrame(step2, schema), table) == 1
    assert load_tree_increment(spark, spark.createDataFrame(step3, schema), table) == 2
    assert load_tree_increment(spark, spark.createDataFrame(step3, schema), table) is None
    got = {r.path: (r.modified_at, bytes(r.content)) for r in read_tree_table(spark, table).collect()}
    assert got == {"/a/x.txt": (t0 + dt.timedelta(hours=1), b"x2"), "/b/y.log": (t0, b"yy")}


def test_hourly_area_traffic_closes_hours_and_drops_late_files(spark, tmp_dir):
    import datetime as dt

    # Delivery times, files and subscriber numbers made up for the test.
    def hour(h):
        return dt.datetime(2026, 3, 1, h)

    flow_rows = []
    for name, n in (("f10", 2), ("f13", 1), ("f09", 4), ("f12", 3), ("f16", 1)):
        flow_rows += [(name, i + 1, f"1860000000{i} 10 20") for i in range(n)]
    flow = spark.createDataFrame(flow_rows, "src_file string, line_no bigint, line string")
    summaries_path = os.path.join(tmp_dir, "summaries")
    J.file_summaries(flow).write.parquet(summaries_path)
    summaries = spark.read.parquet(summaries_path)
    schema = "src_file string, period_start timestamp"
    landing = os.path.join(tmp_dir, "landing")
    spark.createDataFrame([("f10", hour(10)), ("f13", hour(13))], schema).coalesce(1).write.parquet(os.path.join(landing, "b0"))
    out, ckpt = os.path.join(tmp_dir, "hourly"), os.path.join(tmp_dir, "ckpt")
    J.run_until_caught_up(J.hourly_area_traffic(stream_folder(spark, landing + "/*", schema), summaries, out, ckpt))
    late = [("f09", hour(9)), ("f12", hour(12)), ("f16", hour(16)), ("f10", hour(10))]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    J.run_until_caught_up(J.hourly_area_traffic(stream_folder(spark, landing + "/*", schema), summaries, out, ckpt))
    got = {(r.period_start.hour, r.area): (r.lines, r.subscribers, r.up) for r in spark.read.parquet(out).collect()}
    assert got == {(10, 0): (2, 2.0, 20), (12, 0): (3, 3.0, 30), (13, 0): (1, 1.0, 10)}


def test_windowed_event_counts_discard_late_lines(spark, tmp_dir):
    # Log lines made up for the test.
    schema = "src_file string, line_no bigint, line string"
    landing = os.path.join(tmp_dir, "landing")
    first = [("a", 1, "login 2026-03-01T10:10:00.000Z h"), ("a", 2, "login 2026-03-01T12:30:00.000Z h")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "b0"))
    out, ckpt = os.path.join(tmp_dir, "windows"), os.path.join(tmp_dir, "ckpt")
    J.run_until_caught_up(J.windowed_event_counts(stream_folder(spark, landing + "/*", spark.createDataFrame([], schema).schema), out, ckpt))
    second = [("b", 1, "login 2026-03-01T10:50:00.000Z h"), ("b", 2, "login 2026-03-01T12:40:00.000Z h"), ("a", 2, "login 2026-03-01T12:30:00.000Z h")]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    J.run_until_caught_up(J.windowed_event_counts(stream_folder(spark, landing + "/*", spark.createDataFrame([], schema).schema), out, ckpt))
    got = [(r.window_start.hour, r.event, r.n) for r in spark.read.parquet(out).collect()]
    assert got == [(10, "login", 1)]


def test_daily_upsert_rerun_replaces_days(spark, sf0001, tmp_dir):
    import datetime as dt

    from logtally.plans import landing as landing_plans

    table = os.path.join(tmp_dir, "daily")
    lines = landing_plans.listed_landed_traffic(spark, sf0001)
    landing_plans.upsert_daily_totals(lines, table)
    first = sorted(tuple(r) for r in landing_plans.read_daily_totals(spark, table).collect())
    day = first[0][0]
    of_day = landing_plans.listed_landed_traffic(spark, sf0001, days=[day])
    assert 0 < of_day.count() == sum(r[-1] for r in first if r[0] == day)
    landing_plans.traffic_daily_upsert(spark, sf0001, table, days=[day])
    landing_plans.upsert_daily_totals(lines, table, days=[day + dt.timedelta(days=1), day])
    again = sorted(tuple(r) for r in landing_plans.read_daily_totals(spark, table).collect())
    assert again == first
    assert_same(landing_plans.read_daily_totals(spark, table), sf0001, landing_plans.TRAFFIC_DAILY_UPSERT_SQL)
    landing_plans.upsert_daily_totals(lines.where("false"), table, days=[day])
    left = sorted(tuple(r) for r in landing_plans.read_daily_totals(spark, table).collect())
    assert left == [r for r in first if r[0] != day]


def test_file_tree_loads_write_bytes_once(spark, tmp_dir):
    import datetime as dt

    from logtally.streaming.incremental import load_tree_increment

    t0 = dt.datetime(2026, 3, 1)
    schema = "path string, modified_at timestamp, length bigint, content binary"
    table = os.path.join(tmp_dir, "tree")
    first = [("/a", t0, 1, bytearray(b"a")), ("/b", t0, 1, bytearray(b"b"))]
    load_tree_increment(spark, spark.createDataFrame(first, schema), table)
    second = first + [("/c", t0, 1, bytearray(b"c"))]
    load_tree_increment(spark, spark.createDataFrame(second, schema), table)
    second_load = spark.read.parquet(os.path.join(table, "loads", "load=1"))
    assert [r.path for r in second_load.collect()] == ["/c"]


def test_traffic_totals_survive_a_stop_at_any_point(spark, sf0001, dirs):
    import time

    flow = spark.read.parquet(os.path.join(sf0001, "flow_log.parquet"))
    _land(spark, flow, dirs["landing"], list(range(6)), 6, "flow")
    stream = stream_folder(spark, dirs["landing"] + "/*", flow.schema, max_files_per_trigger=1)
    running = J.traffic_totals(stream, dirs["out"], dirs["quarantine"], dirs["ckpt"], once=False)
    deadline = time.time() + 120
    while time.time() < deadline and (running.lastProgress is None or running.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    running.stop()
    stream = stream_folder(spark, dirs["landing"] + "/*", flow.schema, max_files_per_trigger=1)
    J.run_until_caught_up(J.traffic_totals(stream, dirs["out"], dirs["quarantine"], dirs["ckpt"]))
    got = J.read_traffic_totals(spark, dirs["out"])
    assert_same(got, sf0001, traffic_plans.TRAFFIC_TOTALS_DEDUP_SQL)
    bad = spark.read.parquet(dirs["quarantine"]).select("src_file", "line_no", "line", "reason")
    assert_same(bad, sf0001, traffic_plans.FLOW_QUARANTINE_REPORT_SQL)
