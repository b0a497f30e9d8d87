"""Silence alarms over streams that are cut, stopped and ordered in different ways."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from logtally.sinks import tables
from logtally.streaming.jobs import run_until_caught_up
from logtally.streaming.silence import read_silences, watch_silence
from logtally.streaming.sources import stream_folder

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "collector string, landed_at timestamp"
LIMIT = timedelta(hours=6)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def watch(spark, folder, out):
    run_until_caught_up(watch_silence(stream_folder(spark, folder, SCHEMA, 1), out, f"{out}-checkpoint"))


def found(df):
    return sorted((r.collector, *(t and t.astimezone(timezone.utc) for t in tuple(r)[1:])) for r in df.collect())


def test_others_landings_raise_the_alarm(spark, tmp_dir):
    folder, out = f"{tmp_dir}/landed", f"{tmp_dir}/out"
    alarms = lambda: {v: found(tables.read_version(spark, f"{out}/alarms", v)) for v in tables.committed_versions(spark, f"{out}/alarms")}
    land(spark, folder, [("a", at(0)), ("b", at(0)), ("b", None), (None, at(99))])
    watch(spark, folder, out)
    land(spark, folder, [("b", at(6))])
    watch(spark, folder, out)
    # Exactly six hours are no silence yet.
    assert alarms() == {0: [], 1: []}
    land(spark, folder, [("b", at(6.5))])
    watch(spark, folder, out)
    assert alarms()[2] == [("a", at(0), at(6), None)] == found(read_silences(spark, out))
    land(spark, folder, [("a", at(8)), ("b", at(8))])
    watch(spark, folder, out)
    # The alarm was raised before; now its end is known.
    assert alarms()[3] == [] and found(read_silences(spark, out)) == [("a", at(0), at(6), at(8))]


@pytest.mark.parametrize("order", ["time", "mixed"])
def test_any_batches_give_the_same_silences(spark, tmp_dir, order):
    rng = random.Random(4)
    rows = sorted(((c, at(rng.randrange(200) / 2)) for c in "aabbbc" for _ in range(9)), key=lambda r: r[1])
    newest, want = rows[-1][1], []
    for c in "abc":
        own = sorted({t for name, t in rows if name == c})
        want += [(c, t, t + LIMIT, after) for t, after in zip(own, [*own[1:], None]) if (after or newest) - t > LIMIT]
    if order == "mixed":
        rng.shuffle(rows)
    folder, out = f"{tmp_dir}/landed", f"{tmp_dir}/out"
    for i in range(0, len(rows), 18):
        land(spark, folder, rows[i : i + 18])
        if i == 18:
            watch(spark, folder, out)
    watch(spark, folder, out)
    assert found(read_silences(spark, out)) == sorted(want, key=lambda r: r[:2]) and len(want) > 5
