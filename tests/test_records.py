"""Strict record parsing: traffic lines, pairs and events, with the three malformed-line policies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.operators import records as R

# (line, expected (msisdn, up, down) or the rejection reason); numbers made up for the test
TRAFFIC = [
    ("0100 +5 -007", ("0100", 5, -7)),
    ("x 1 2 extra", ("x", 1, 2)),
    (" 1 2", ("", 1, 2)),
    ("x 1 2 ", ("x", 1, 2)),
    ("x 1", "fields"),
    ("x  1 2", "up"),
    ("x 1.0 2", "up"),
    ("x 1 2\t", "down"),
    ("x 1 2\r", "down"),
    ("x 9223372036854775808 0", "up"),
    ("x -9223372036854775808 9223372036854775807", ("x", -9223372036854775808, 9223372036854775807)),
    ("x １ 2", "up"),
    ("x - 2", "up"),
    ("msisdn up down", "up"),
    ("x\t1\t2", "fields"),
    ("", "fields"),
    (None, "null"),
]


@pytest.fixture(scope="module")
def traffic(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(TRAFFIC)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


def test_parse_traffic_cases(traffic):
    got = {r.line_no: r for r in R.parse_traffic(traffic).collect()}
    for i, (line, want) in enumerate(TRAFFIC):
        r = got[i + 1]
        if isinstance(want, tuple):
            assert r.reason is None, line
            assert (r.msisdn, r.up, r.down) == want, line
        else:
            assert r.reason == want, line


def test_fail_on_malformed_survives_pruning(spark, traffic):
    strict = R.fail_on_malformed(R.parse_traffic(traffic), "traffic line")
    with pytest.raises(Exception, match="malformed traffic line"):
        strict.count()
    with pytest.raises(Exception, match="malformed traffic line"):
        strict.select("msisdn").collect()
    good = traffic.where(F.col("line_no") <= 4)
    assert R.fail_on_malformed(R.parse_traffic(good)).count() == 4


def test_valid_and_quarantine_are_disjoint(traffic):
    parsed = R.parse_traffic(traffic)
    valid = {r.line_no for r in R.valid_only(parsed).collect()}
    bad = {r.line_no for r in R.quarantined(parsed).collect()}
    assert not valid & bad
    assert valid | bad == set(range(1, len(TRAFFIC) + 1))


def test_dedupe_keeps_one_row_per_line(spark):
    rows = [("f", 1, "a 1 2"), ("f", 1, "a 1 2"), ("f", 2, "a 1 2"), ("g", 1, "a 1 2")]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    assert R.dedupe_lines(R.valid_only(R.parse_traffic(df))).count() == 3


def test_parse_pairs(spark):
    rows = [(1, "+5 07"), (2, "5 7 extra"), (3, "5"), (4, "5,7"), (5, "1.5 2"), (6, "1  2"), (7, "99999999999999999999 1"), (8, ""), (9, None)]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r.line_no: (r.k, r.v, r.reason) for r in R.parse_pairs(df).collect()}
    assert got[1] == (5, 7, None) and got[2] == (5, 7, None)
    assert [got[i][2] for i in range(3, 10)] == ["fields", "fields", "k", "v", "k", "fields", "null"]


def test_parse_events(spark):
    rows = [
        (1, "login 2026-03-01T13:41:22.416Z node-1 user=u7 ms=3"),
        (2, "login 2026-03-01T13:41:22.416Z"),
        (3, "login 2026-02-30T13:41:22.416Z node"),
        (4, "login 2026-03-01T13:41:22.41Z node"),
        (5, " login 2026-03-01T13:41:22.416Z"),
        (6, "login"),
        (7, "x 2026-03-01T13:41:22.416Z h user="),
        (8, "x 2026-03-01T13:41:22.416Z h other=1"),
        (9, None),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r.line_no: r for r in R.parse_events(df).collect()}
    assert got[1].reason is None and got[1].host == "node-1" and got[1].user == "u7"
    assert got[1].ts == dt.datetime(2026, 3, 1, 13, 41, 22, 416000)
    assert got[2].reason is None and got[2].host is None and got[2].user is None
    assert got[3].reason == "ts" and got[4].reason == "ts"
    assert got[5].reason == "event" and got[6].reason == "event" and got[9].reason == "null"
    assert got[7].reason is None and got[7].user is None and got[8].user is None
