"""Record files: exact bytes, shards, per-area outputs, ordered outputs and save modes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logtally.sinks import text as S


def _part_lines(path: str) -> list[list[str]]:
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    return [open(f, encoding="utf-8", newline="").read().split("\n")[:-1] for f in files]


@pytest.fixture()
def totals(spark):
    rows = [("186001", 21, 42, 63), ("", 1, 2, 3), ("a\tb", 0, 0, 0), ("137x", None, 5, None)]
    return spark.createDataFrame(rows, "msisdn string, up bigint, down bigint, total bigint")


def test_record_bytes_and_separators(spark, totals, tmp_dir):
    tab = os.path.join(tmp_dir, "tab")
    S.write_sharded(totals, tab, "msisdn", ["up", "down", "total"], num_shards=1)
    assert _part_lines(tab) == [["\t1\t2\t3", "137x\t\t5\t", "186001\t21\t42\t63", "a\tb\t0\t0\t0"]]
    space = os.path.join(tmp_dir, "space")
    S.write_sharded(totals, space, "msisdn", ["up", "down", "total"], num_shards=1, value_sep=" ")
    assert _part_lines(space)[0][2] == "186001\t21 42 63"
    back = {r.key: (r.up, r.down, r.total) for r in S.read_records(spark, space, ["up", "down", "total"], " ").collect()}
    assert back["a\tb"] == ("0", "0", "0") and back[""] == ("1", "2", "3")


def test_modes(spark, totals, tmp_dir):
    out = os.path.join(tmp_dir, "o")
    S.write_records(totals, out, "msisdn", ["up"])
    with pytest.raises(Exception):
        S.write_records(totals, out, "msisdn", ["up"])
    S.write_records(totals.limit(1), out, "msisdn", ["up"], mode="overwrite")
    assert sum(len(x) for x in _part_lines(out)) == 1


def test_failed_job_leaves_no_part_files(spark, tmp_dir):
    from logtally.operators import records as R

    df = spark.createDataFrame([("f", 1, "a 1 2"), ("f", 2, "bad")], "src_file string, line_no bigint, line string")
    out = os.path.join(tmp_dir, "failed")
    with pytest.raises(Exception):
        S.write_records(R.fail_on_malformed(R.parse_traffic(df)), out, "msisdn", ["up"], mode="overwrite")
    assert not glob.glob(os.path.join(out, "part-*"))


def test_shards_hold_each_key_once_sorted(spark, tmp_dir):
    words = spark.createDataFrame([(f"w{i:03d}", i) for i in range(200)], "word string, n bigint")
    out = os.path.join(tmp_dir, "shards")
    S.write_sharded(words, out, "word", ["n"], num_shards=4)
    shards = _part_lines(out)
    assert len(shards) == 4
    keys = [ln.split("\t")[0] for shard in shards for ln in shard]
    assert sorted(keys) == [f"w{i:03d}" for i in range(200)]
    for shard in shards:
        ks = [ln.split("\t")[0].encode() for ln in shard]
        assert ks == sorted(ks)


def test_by_area_layout_and_order(spark, tmp_dir):
    rows = [(a, f"{a}{i:04d}", i, i, 2 * i) for a in (0, 1, 5) for i in range(50)]
    df = spark.createDataFrame(rows, "area int, msisdn string, up bigint, down bigint, total bigint").repartition(7)
    out = os.path.join(tmp_dir, "areas")
    S.write_by_area(df, out, "msisdn", ["up", "down", "total"])
    assert sorted(d for d in os.listdir(out) if d.startswith("area=")) == ["area=0", "area=1", "area=5"]
    for a in (0, 1, 5):
        lines = [ln for part in _part_lines(os.path.join(out, f"area={a}")) for ln in part]
        keys = [ln.split("\t")[0] for ln in lines]
        assert keys == sorted(keys) and len(keys) == 50
        assert lines[1] == f"{a}0001\t1 1 2"
    back = S.read_by_area(spark, out, ["up", "down", "total"])
    assert back.count() == 150 and back.where(F.col("area") == 5).count() == 50


def test_ordered_output_positions(spark, tmp_dir):
    df = spark.createDataFrame([(i % 17, (i * 7919) % 1000) for i in range(3000)], "k bigint, v bigint").distinct()
    out = os.path.join(tmp_dir, "ordered")
    S.write_ordered(df, out, [F.col("k").desc(), F.col("v").asc()], "k", ["v"], num_files=8)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 8
    flat = [tuple(map(int, ln.split("\t"))) for part in _part_lines(out) for ln in part]
    assert flat == sorted(flat, key=lambda kv: (-kv[0], kv[1]))
    pos = {r.value: r.pos for r in S.read_positions(spark, out).collect()}
    assert sorted(pos.values()) == list(range(1, len(flat) + 1))
    assert all(pos[f"{k}\t{v}"] == i + 1 for i, (k, v) in enumerate(flat))
