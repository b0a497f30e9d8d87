"""Freshness and concurrency at single moments, against plain Python over made-up events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import product

from logtally.operators.landing import traffic_subtotals
from logtally.operators.timelines import concurrent_users, data_freshness

START = datetime(2026, 3, 1, 10, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def utc(rows):
    return [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows]


def test_newest_hour_landed_by_an_event(spark):
    rng = random.Random(1)
    landings = [(START + rng.randrange(30) * HOUR, START + timedelta(minutes=rng.randrange(0, 3000, 7))) for _ in range(60)]
    landings += [(START + 50 * HOUR, None), (START, START + 9 * HOUR), (START, START + 9 * HOUR)]
    moments = [START + timedelta(minutes=m) for m in range(-90, 6000, 7)] + [START + 9 * HOUR]
    events = spark.createDataFrame([(t,) for t in moments], "ts timestamp")
    manifest = spark.createDataFrame(landings, "period_start timestamp, landed_at timestamp")
    want = [(t, max((h for h, at in landings if at and at <= t), default=None)) for t in moments]
    assert sorted(utc(data_freshness(events, manifest).collect()), key=str) == sorted(want, key=str)
    assert {r.newest_hour for r in data_freshness(events, manifest.limit(0)).collect()} == {None}


def test_most_users_at_one_moment(spark):
    rng = random.Random(2)
    rows = [(f"u{rng.randrange(12)}", START + timedelta(seconds=rng.randrange(0, 9 * 3600, 300))) for _ in range(150)]
    # One user keeps on for hours in which nobody else comes or goes, another comes just as its time is over.
    rows += [("long", START + timedelta(hours=20, minutes=20 * i)) for i in range(16)]
    rows += [("long", START + timedelta(hours=20, minutes=20 * 15 + 30)), ("next", START + timedelta(hours=20, minutes=20 * 15 + 60)), (None, START)]
    want = {}
    moments = {t for _, t in rows} | {START + i * HOUR for i in range(40)}
    for at in sorted(moments):
        users = len({u for u, t in rows if u and t <= at < t + timedelta(minutes=30)})
        hour = at.replace(minute=0, second=0)
        if users > want.get(hour, (0,))[0]:
            want[hour] = (users, at)
    events = spark.createDataFrame(rows, "user string, ts timestamp")
    found = {hour: (peak, at) for hour, peak, at in utc(concurrent_users(events).collect())}
    assert found == want and max(p for p, _ in found.values()) > 3
    assert concurrent_users(events.limit(0)).count() == 0


def test_subtotals_count_each_subscriber_once(spark):
    days = [datetime(2026, 3, d, 5, tzinfo=timezone.utc) for d in (1, 2, 3)]
    rng = random.Random(5)
    rows = [(rng.choice(["1861", "1862", "1361", "", None]), rng.randrange(9), rng.randrange(9), rng.choice("xyz"), rng.choice(days)) for _ in range(60)]
    want = {}
    for msisdn, up, down, collector, hour in rows:
        area = {"186": 0, "136": 1}.get((msisdn or "")[:3], 5)
        for key in product((area, None), (hour.date(), None), (collector, None)):
            cell = want.setdefault(key, [0, set(), 0, 0])
            cell[0] += 1
            cell[1] |= {msisdn} - {None}
            cell[2] += up
            cell[3] += down
    df = spark.createDataFrame(rows, "msisdn string, up long, down long, collector string, period_start timestamp")
    out = traffic_subtotals(df).collect()
    assert len(out) == len(want)
    assert {tuple(r) for r in out} == {(*k, n, len(who), up, down, up + down) for k, (n, who, up, down) in want.items()}
