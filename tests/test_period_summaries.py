"""Stored day and hour summaries against exact numbers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from logtally.operators import period_summaries as P
from logtally.plans import landing
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows

DAY = datetime(2026, 3, 1, 23, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_is_near_the_exact_numbers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, rows = duckdb_rows(folder, landing.EXACT_RETENTION_SQL)
    exact = {tuple(r[:2]): r[2:] for r in rows}
    found = {(r.from_day, r.to_day): (r.returning, r.lost, r.gained) for r in landing.subscriber_retention(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(found) > 10
    for days, numbers in exact.items():
        assert all(abs(a - b) <= 0.05 * sum(numbers) for a, b in zip(found[days], numbers)), (days, found[days], numbers)


def test_late_file_updates_its_day(spark, tmp_dir):
    active = lambda day, ids: spark.createDataFrame([(str(i) if i else "", DAY + timedelta(days=day)) for i in ids], "msisdn string, period_start timestamp")
    P.add_active_subscribers(active(0, range(300)).union(active(1, range(100, 500))), tmp_dir)
    compare = lambda: [tuple(r)[2:] for r in P.compare_days(spark, tmp_dir).collect()]
    assert compare() == [(200, 100, 200)]
    # A file of the first day lands late, and once more.
    for _ in range(2):
        P.add_active_subscribers(active(0, range(400, 600)), tmp_dir)
        assert compare() == [(300, 200, 100)]
    asked = spark.range(1).select(F.lit("2026-03-02").cast("date").alias("from_day"), F.lit("2026-03-01").cast("date").alias("to_day"))
    assert [tuple(r)[2:] for r in P.compare_days(spark, tmp_dir, asked).collect()] == [(300, 100, 200)]


def test_quantiles_of_any_period(spark, tmp_dir):
    rng = random.Random(7)
    rows = [(f"f{hour}-{g}", g, DAY + timedelta(hours=hour), int(rng.expovariate(1e-6)), 1) for hour in range(6) for g in "ab" for _ in range(3000)]
    lines = spark.createDataFrame(rows, "src_file string, collector string, period_start timestamp, up long, down long")
    P.add_record_sizes(lines, tmp_dir)
    # Summarised again, a file is not counted twice.
    P.add_record_sizes(lines.where("src_file = 'f2-a'"), tmp_dir)
    start, end = (str((DAY + timedelta(hours=h)).replace(tzinfo=None)) for h in (1, 4))
    for r in P.record_size_quantiles(spark, tmp_dir, by=["collector"], start=start, end=end).collect():
        sizes = sorted(u + d for _, g, t, u, d in rows if g == r.collector and 1 <= (t - DAY).total_seconds() / 3600 < 4)
        assert r.records == len(sizes) == 9000
        for rank, value in zip((0.5, 0.9, 0.99), r.quantiles):
            assert abs(sum(s <= value for s in sizes) / len(sizes) - rank) < 0.01
    assert P.record_size_quantiles(spark, f"{tmp_dir}/none").count() == 0
