"""Inputs as they land at scale: tables in part files, late files, damaged archives, sums near the 64-bit range."""

from __future__ import annotations

import gzip
import os

import pytest
from logtally.operators import traffic as TR
from logtally.plans import jobs, streams
from logtally.sinks import tables
from logtally.sinks import text as sinks
from logtally.sources.files import file_lines
from logtally.streaming import jobs as J
from logtally.streaming.sources import stream_folder
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory) -> str:
    """The small tables, each as a folder of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("flow_log", "event_log", "corpus_lines", "landed_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.word_count_stream, streams.WORD_COUNT_STREAM_SQL),
        (streams.event_count_stream, streams.EVENT_COUNT_STREAM_SQL),
        (streams.traffic_totals_stream, streams.TRAFFIC_TOTALS_STREAM_SQL),
        (streams.event_ingest_stream, streams.EVENT_INGEST_STREAM_SQL),
        (streams.flow_file_stream_ingest, streams.FLOW_FILE_STREAM_INGEST_SQL),
        (streams.traffic_totals_incremental, streams.TRAFFIC_TOTALS_INCREMENTAL_SQL),
    ],
)
def test_streams_over_part_files(spark, sf0001, parts, query, sql):
    assert_same(query(spark, parts), sf0001, sql)


@pytest.mark.parametrize("query", [streams.traffic_hourly_stream_watermark, streams.event_count_windowed_stream])
def test_windowed_streams_over_part_files(spark, parts, query):
    assert query(spark, parts).count() > 0


def test_lines_that_land_after_the_job_started(spark, tmp_dir):
    flow, manifest = f"{tmp_dir}/flow", f"{tmp_dir}/manifest"
    lines = lambda f: spark.createDataFrame([(f, 1, "13600000001 1 2")], "src_file string, line_no long, line string")
    delivery = lambda f: spark.createDataFrame([(f,)], "src_file string")
    lines("a").write.parquet(flow)
    delivery("a").write.parquet(manifest)
    deliveries = stream_folder(spark, manifest, "src_file string")
    run = lambda: J.run_until_caught_up(J.ingest_landed_files(deliveries, lambda: spark.read.parquet(flow), f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
    run()
    lines("b").write.mode("append").parquet(flow)
    delivery("b").write.mode("append").parquet(manifest)
    run()
    assert {r.src_file for r in J.read_batches(spark, f"{tmp_dir}/out", "typed", ["src_file"]).collect()} == {"a", "b"}


def test_sums_do_not_depend_on_row_order(spark):
    top = 2**63 - 1
    rows = spark.createDataFrame([("186", top, 0), ("186", 1, 0), ("186", -5, 0)], "msisdn string, up long, down long").coalesce(1)
    assert TR.traffic_totals(rows).first().up == top - 4
    assert TR.area_summary(rows).first().total == top - 4
    for total in (TR.traffic_totals, TR.area_summary):
        with pytest.raises(Exception, match="leaves the 64-bit range"):
            total(rows.where("up > 0")).collect()


def test_damaged_gzip_is_named(spark):
    data = gzip.compress(b"a\nb\n" * 1000)
    files = lambda content: spark.createDataFrame([("/x/a.gz", bytearray(content))], "path string, content binary")
    assert file_lines(files(data)).count() == 2000
    with pytest.raises(Exception, match="damaged gzip file: /x/a.gz"):
        file_lines(files(data[:-20])).collect()


def test_output_that_a_pattern_matches_is_refused(spark, tmp_dir):
    path = os.path.join(tmp_dir, "a")
    os.makedirs(path)
    with open(os.path.join(path, "x.txt"), "w") as f:
        f.write("one two\n")
    with pytest.raises(ValueError, match="holds input"):
        jobs.word_count(spark, f"{tmp_dir}/*", path, mode="overwrite")
    assert os.path.exists(os.path.join(path, "x.txt"))


def test_positions_when_the_split_size_changes(spark, tmp_dir):
    out = f"{tmp_dir}/lines"
    spark.range(20_000).selectExpr("format_string('%06d', id) as value").coalesce(1).write.text(out)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        placed = sinks.read_positions(spark, out)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7k")
        assert [(r.pos, int(r.value)) for r in placed.orderBy("pos").collect()] == [(i + 1, i) for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_typed_table_without_valid_lines(spark, tmp_dir):
    bad = spark.createDataFrame([("f", 1, None, "x", "fields")], "src_file string, line_no long, up long, line string, reason string")
    tables.write_typed_and_quarantine(bad, f"{tmp_dir}/t", ["src_file", "line_no", "up"])
    assert tables.read_typed(spark, f"{tmp_dir}/t", ["src_file", "line_no", "up"]).count() == 0
    assert tables.read_quarantine(spark, f"{tmp_dir}/t").count() == 1
