"""Traffic totals, home areas, dictionary lookups, rankings and approximate answers."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from logtally.operators import records as R
from logtally.operators import traffic as TR
from logtally.plans import corpus as corpus_plans
from logtally.plans import events as event_plans
from logtally.plans import traffic as traffic_plans

# Subscriber numbers and volumes made up for the test.
LINES = [
    "18600000001 10 20",
    "18600000001 10 20",
    "18600000001 1 2",
    "18600000002 0 0",
    "13600000003 3000000000 1",
    "13700000004 -4 9",
    "18300000005 7 8",
    "15000000006 2 3",
    "18 1 1",
    " 5 5",
]
EXPECTED = {
    "18600000001": (0, 21, 42, 63),
    "18600000002": (0, 0, 0, 0),
    "13600000003": (1, 3000000000, 1, 3000000001),
    "13700000004": (2, -4, 9, 5),
    "18300000005": (3, 7, 8, 15),
    "15000000006": (5, 2, 3, 5),
    "18": (5, 1, 1, 2),
    "": (5, 5, 5, 10),
}


@pytest.fixture(scope="module")
def records(spark):
    df = spark.createDataFrame([("f", i + 1, ln) for i, ln in enumerate(LINES)], "src_file string, line_no bigint, line string")
    return R.fail_on_malformed(R.parse_traffic(df))


def test_totals_by_area(records):
    got = {r.msisdn: (r.area, r.up, r.down, r.total) for r in TR.traffic_totals_by_area(records).collect()}
    assert got == EXPECTED


def test_area_table_lookup(spark, records):
    areas = spark.createDataFrame([("186", 0, "north"), ("150", 4, "extra")], "prefix string, area int, area_name string")
    got = {r.msisdn: (r.area, r.area_name) for r in TR.assign_area(TR.traffic_totals(records), areas=areas).collect()}
    assert got["18600000001"] == (0, "north") and got["15000000006"] == (4, "extra")
    assert got["13600000003"] == (5, None) and got["18"] == (5, None)
    twice = spark.createDataFrame([("186", 0, "a"), ("186", 1, "b")], "prefix string, area int, area_name string")
    with pytest.raises(Exception, match="listed twice"):
        TR.assign_area(TR.traffic_totals(records), areas=twice).collect()


def test_summary_top_and_hot(records):
    summary = {r.area: (r.subscribers, r.lines, r.total) for r in TR.area_summary(records).collect()}
    assert summary[0] == (2, 4, 63) and summary[5] == (3, 3, 17)
    top = [(r.area, r.rank, r.msisdn) for r in TR.top_subscribers_by_area(records, k=1).collect()]
    assert sorted(top) == [(0, 1, "18600000001"), (1, 1, "13600000003"), (2, 1, "13700000004"), (3, 1, "18300000005"), (5, 1, "")]
    hot = {r.msisdn: r.share for r in TR.hot_subscribers(records, threshold=0.2).collect()}
    assert hot == {"18600000001": 0.3}


def test_overflowing_sum_fails(spark):
    df = spark.createDataFrame([("f", 1, "a 9223372036854775807 0"), ("f", 2, "a 1 0")], "src_file string, line_no bigint, line string")
    with pytest.raises(Exception):
        TR.traffic_totals(R.valid_only(R.parse_traffic(df))).collect()


def _exact(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("flow_log", "corpus_lines", "event_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.area: r for r in traffic_plans.approx_subscriber_total_quantiles(spark, sf001).collect()}
    rows = _exact(sf001, traffic_plans.TRAFFIC_TOTALS_BY_AREA_DEDUP_SQL)
    by_area: dict[int, list[int]] = {}
    for area, _m, _u, _d, total in rows:
        by_area.setdefault(area, []).append(total)
    for area, totals in by_area.items():
        totals.sort()
        n = len(totals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[area], name)
            assert v in totals
            lo = sum(1 for t in totals if t < v)
            hi = sum(1 for t in totals if t <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (area, name)


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {r.area: r.subscribers for r in traffic_plans.approx_distinct_subscribers_by_area(spark, sf001).collect()}
    exact = dict(_exact(sf001, traffic_plans.VALID_FLOW_CTE + " SELECT area, count(DISTINCT msisdn) FROM areas GROUP BY area"))
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    words = corpus_plans.approx_distinct_words(spark, sf001).first().words
    vocab = _exact(sf001, f"SELECT count(*) FROM ({corpus_plans.WORD_COUNT_SQL})")[0][0]
    assert abs(words - vocab) <= 0.05 * vocab
    users = {r.event: r.users for r in event_plans.approx_event_distinct_users(spark, sf001).collect()}
    exact_users = {e: u for e, _lines, u in _exact(sf001, event_plans.EVENT_DISTINCT_USERS_SQL)}
    assert set(users) == set(exact_users)
    assert all(abs(users[e] - exact_users[e]) <= 0.05 * exact_users[e] for e in exact_users)


def test_heavy_hitters_guarantees(spark, sf001):
    got = {r.word: r.est_n for r in corpus_plans.approx_word_heavy_hitters(spark, sf001).collect()}
    counts = dict(_exact(sf001, corpus_plans.WORD_COUNT_SQL))
    w = sum(counts.values())
    for word, c in counts.items():
        if c >= 0.001 * w:
            assert word in got, word
    for word, est in got.items():
        assert counts[word] >= 0.0009 * w
        assert abs(est - counts[word]) <= 0.0001 * w


def test_usage_segments(spark, sf001):
    seg = traffic_plans.subscriber_usage_clusters(spark, sf001)
    rows = seg.select("msisdn", "segment").collect()
    assert len(rows) == len({r.msisdn for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg(F.log1p(F.greatest("up", F.lit(0))) + F.log1p(F.greatest("down", F.lit(0)))).alias("m"))
    ordered = [r.m for r in means.orderBy("segment").collect()]
    assert ordered == sorted(ordered)


def test_latency_quantiles_within_rank_error(spark, sf001):
    got = {r.event: r for r in event_plans.event_latency_quantiles(spark, sf001).collect()}
    sql = event_plans.VALID_EVENTS_CTE + """
    , fifth AS (
      SELECT v.event, split_part((string_split(p.line, ' '))[5], ' ', 1) AS f5
      FROM valid v JOIN parsed p USING (src_file, line_no)
    )
    SELECT event, TRY_CAST(substr(f5, 4) AS BIGINT) AS ms FROM fifth
    WHERE starts_with(f5, 'ms=') AND regexp_full_match(substr(f5, 4), '[+-]?[0-9]+') AND TRY_CAST(substr(f5, 4) AS BIGINT) IS NOT NULL
    """
    by_event: dict[str, list[int]] = {}
    for event, ms in _exact(sf001, sql):
        by_event.setdefault(event, []).append(ms)
    assert set(got) == set(by_event)
    for event, values in by_event.items():
        values.sort()
        n = len(values)
        assert got[event].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[event], name)
            lo = sum(1 for t in values if t < v)
            hi = sum(1 for t in values if t <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (event, name)


def test_overflow_fails_without_ansi(spark):
    df = spark.createDataFrame([("f", 1, "a 9223372036854775807 0"), ("f", 2, "a 1 0")], "src_file string, line_no bigint, line string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="64-bit"):
            TR.traffic_totals(R.valid_only(R.parse_traffic(df))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_hot_share_boundary_is_exact(spark):
    # 29 lines of one made-up subscriber out of 5800: exactly 0.5 percent.
    lines = ["a 1 1"] * 29 + [f"b{i} 1 1" for i in range(5771)]
    df = spark.createDataFrame([("f", i + 1, ln) for i, ln in enumerate(lines)], "src_file string, line_no bigint, line string")
    hot = {r.msisdn: r.lines for r in TR.hot_subscribers(R.valid_only(R.parse_traffic(df)), threshold=0.005).collect()}
    assert hot == {"a": 29}
