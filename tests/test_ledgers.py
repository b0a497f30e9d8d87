"""Billing and gateway history kept over several runs, with late files and stops."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from logtally.operators.billing import close_days, read_billing
from logtally.operators.gateway_history import add_landed_files, read_history
from logtally.sinks import tables

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def rows(df) -> set:
    return {tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.collect()}


def _stop():
    raise KeyboardInterrupt


def test_closed_days_never_change(spark, tmp_dir, monkeypatch):
    lines = lambda *names: spark.createDataFrame([(n, "s1", 10, len(n)) for n in names], "src_file string, msisdn string, up long, down long")
    files = [("a", 1, at(3), at(4)), ("bb", 2, at(23), at(30)), ("ccc", 3, at(5), at(30.1)), ("dddd", 4, at(5), None), ("eeeee", 5, at(25), at(26))]
    manifest = lambda n: spark.createDataFrame(files[:n], "src_file string, delivery_id long, period_start timestamp, landed_at timestamp")
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    close = lambda n, hour: close_days(lines(*(f[0] for f in files[:n])), manifest(n), tmp_dir, at(hour))
    assert close(2, 29) == [] and rows(read_billing(spark, tmp_dir)) == set()
    assert close(2, 30) == [first] and rows(read_billing(spark, tmp_dir)) == {(first, "s1", 23, 0)}
    write = tables.write_version
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "write_version", lambda df, path, n: _stop() if path.endswith("days") else write(df, path, n))
        close(4, 40)
    assert rows(read_billing(spark, tmp_dir)) == {(first, "s1", 23, 0)}
    for _ in range(2):
        assert close(4, 40) == [] and rows(read_billing(spark, tmp_dir)) == {(first, "s1", 23, 27)}
    assert close(5, 54) == [second]
    assert rows(read_billing(spark, tmp_dir)) == {(first, "s1", 23, 27), (second, "s1", 15, 0)}


def test_late_file_corrects_the_history(spark, tmp_dir, monkeypatch):
    schema = "src_file string, msisdn string, collector string, period_start timestamp"
    land = lambda *files: add_landed_files(spark.createDataFrame([r for f in files for r in f], schema), tmp_dir)
    first = [("f1", "s", "gw1", at(1)), ("f1", "t", "gw1", at(1))]
    second = [("f2", "s", "gw1", at(5)), ("f3", "s", "gw2", at(6))]
    land(first)
    land(first, second)
    other = ("t", "gw1", at(1), None)
    assert rows(read_history(spark, tmp_dir)) == {("s", "gw1", at(1), at(6)), ("s", "gw2", at(6), None), other}
    # Two lines of another gateway outweigh the one known for that hour; one more line only ties.
    late = [("f4", "s", "gw2", at(5)), ("f4", "s", "gw2", at(5)), ("f5", "t", "gw0", at(1)), ("f6", "s", "gw3", at(1))]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("logtally.operators.gateway_history.gateway_periods", lambda _: _stop())
        land(late)
    for _ in range(2):
        land(first, late)
        assert rows(read_history(spark, tmp_dir)) == {("s", "gw1", at(1), at(5)), ("s", "gw2", at(5), None), ("t", "gw0", at(1), None)}
