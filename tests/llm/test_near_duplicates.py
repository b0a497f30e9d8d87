"""Near-duplicate groups against a comparison of every two documents."""

from __future__ import annotations

import random

import pytest
from logtally.llm.components import connected_components
from logtally.llm.near_duplicates import near_duplicates
from pyspark.sql import functions as F


def shingles(text):
    w = [x for x in (text or "").translate({i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if x]
    w = ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in w]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def by_comparing_all(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    links = [
        (a, b)
        for k, (a, x) in enumerate(sets)
        for b, y in sets[:k]
        if x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    sizes = {}
    for i, s in sets:
        sizes[i] = max(sizes.get(i, 0), len(s))
    group = smallest_reachable(sizes, links)
    return {(i, n, group[i], group[i] == i) for i, n in sizes.items()}


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return out


def test_groups_match_comparing_every_two_documents(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(40):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        rows += [" ".join(edited(rng, base, rng.randrange(0, 3))) for _ in range(rng.randrange(1, 6))]
    chain = [f"c{i}" for i in range(200)]
    rows += [" ".join(chain[i * 15 : i * 15 + 120]) for i in range(6)]  # each is near the next one only
    rows += [None, "", " \t\n", "one", "ONE", "one two", "É a", "é a", "x y z", "x y z", "same words here"] + ["same words here"] * 3
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    rng.shuffle(rows)
    rows += [(None, "one two three four five"), (3, rows[0][1]), (rows[1][0], rows[1][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit(1), "key": F.lit("x"), "n": F.lit(None)})
    assert {tuple(r) for r in near_duplicates(df).collect()} == by_comparing_all(rows)


def test_large_group_of_near_copies_is_one_group(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(rng, base, 2))) for i in range(400)] + [(1000 + i, " ".join(base)) for i in range(300)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == 700
    assert {tuple(r) for r in out} == by_comparing_all(rows)


def test_texts_longer_than_their_samples(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(25):
        base = [f"w{rng.randrange(9000)}" for _ in range(rng.randrange(300, 1500))]
        rows += [" ".join(edited(rng, base, len(base) * part // 100)) for part in (0, 1, 1, 2, 6)]
    rows = list(enumerate(rows))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == by_comparing_all(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    out = near_duplicates(df)
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert out.count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1), (None, 2)], [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 90)]])
def test_components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    ids = {x for e in links if None not in e for x in e}
    want = smallest_reachable(ids, [e for e in links if None not in e])
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == {i: c for i, c in want.items() if i != c}
