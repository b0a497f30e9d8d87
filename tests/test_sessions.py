"""User sessions cut in hour buckets and merged across bucket edges, against a plain per-user scan."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from logtally.operators.sessions import frequent_paths, user_sessions


def python_sessions(rows, timeout=dt.timedelta(minutes=30)):
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > timeout:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


def test_sessions_cross_hour_edges(spark):
    base = dt.datetime(2026, 3, 1, 10, 0)
    # Event times made up for the test: a chain every 20 minutes for five hours,
    # gaps of exactly 30 and of 31 minutes, and a burst at the same instant.
    rows = [("chain", base + dt.timedelta(minutes=20 * i)) for i in range(16)]
    rows += [("edge", base + dt.timedelta(minutes=m)) for m in (59, 61, 91, 122)]
    rows += [("burst", base)] * 3
    df = spark.createDataFrame(rows, "user string, ts timestamp")
    got = sorted(tuple(r) for r in user_sessions(df).collect())
    assert got == python_sessions(rows)
    assert [g for g in got if g[0] == "chain"] == [("chain", base, base + dt.timedelta(minutes=300), 16)]
    assert [g[3] for g in got if g[0] == "edge"] == [3, 1]


def test_sessions_with_a_dominant_user(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(3000):
        rows.append(("hot", base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))))
    for u in range(50):
        for _ in range(40):
            rows.append((f"u{u}", base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))))
    df = spark.createDataFrame(rows, "user string, ts timestamp").repartition(8)
    got = sorted(tuple(r) for r in user_sessions(df).collect())
    assert got == python_sessions(rows)


def test_frequent_paths_match_checking_every_user(spark):
    rng, start = random.Random(3), dt.datetime(2026, 3, 1)
    rows = []
    for user in range(150):
        for line in range(rng.randrange(1, 9)):
            rows.append((f"u{user}", rng.choice("aaabbcdefgh"), start + dt.timedelta(seconds=rng.randrange(3)), rng.choice(["f", "é", "g"]), line))
    own = {}
    for user, event, ts, file, line in rows:
        own.setdefault(user, []).append((ts, file.encode(), line, event))
    taken = Counter()
    for events in own.values():
        names = [e for *_, e in sorted(events)]
        taken.update({p for k in range(2, len(names) + 1) for p in combinations(names, k)})
    rows.append((None, "a", start, "f", 0))
    df = spark.createDataFrame(rows, "user string, event string, ts timestamp, src_file string, line_no long")
    # Two percent of 150 users are exactly three.
    want = {(" ".join(p), len(p), n) for p, n in taken.items() if n >= 3}
    assert {tuple(r) for r in frequent_paths(df).collect()} == want and max(k for _, k, _ in want) > 4
    assert frequent_paths(df.limit(0)).count() == 0
