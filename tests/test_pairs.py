"""Distinct pairs in total order, with true 64-bit comparison."""

from __future__ import annotations

import os

from logtally.operators import pairs as P


def test_pair_sort_default_order(spark, tmp_dir):
    pairs = [[9, 10], [10, 1], [9, 2], [9, 2], [-1, 0], [5, 4294967296], [5, 0]]
    df = spark.createDataFrame(pairs, "k bigint, v bigint")
    got = P.write_sorted_pairs(spark, df, os.path.join(tmp_dir, "one"), num_files=1).orderBy("pos").collect()
    assert [(r.pos, r.k, r.v) for r in got] == [(1, 10, 1), (2, 9, 2), (3, 9, 10), (4, 5, 0), (5, 5, 4294967296), (6, -1, 0)]
    asc = P.write_sorted_pairs(spark, df, os.path.join(tmp_dir, "asc"), ascending=(True, True), num_files=3).orderBy("pos").collect()
    assert [(r.k, r.v) for r in asc] == [(-1, 0), (5, 0), (5, 4294967296), (9, 2), (9, 10), (10, 1)]


def test_extreme_values(spark, tmp_dir):
    lo, hi = -(2**63), 2**63 - 1
    pairs = [(0, hi), (0, lo), (0, 0), (0, 2**32), (0, -(2**32)), (hi, 1), (lo, 1)]
    df = spark.createDataFrame(pairs, "k bigint, v bigint")
    got = P.write_sorted_pairs(spark, df, os.path.join(tmp_dir, "x"), num_files=4).orderBy("pos").collect()
    assert [(r.k, r.v) for r in got] == sorted(pairs, key=lambda kv: (-kv[0], kv[1]))


def test_summaries(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, -3), (2, 7)], "k bigint, v bigint")
    s = {r.k: (r.lines, r.distinct_v, r.min_v, r.max_v) for r in P.key_summary(df).collect()}
    assert s == {1: (3, 2, -3, 5), 2: (1, 1, 7, 7)}
    g = {r.k: r.vs for r in P.value_groups(df).collect()}
    assert g == {1: [-3, 5], 2: [7]}
    d = [(r.k, r.v, r.n) for r in P.duplicate_pairs(df).collect()]
    assert d == [(1, 5, 2)]


def test_sort_pairs_returns_ordered_distinct_rows(spark):
    df = spark.createDataFrame([(1, 2), (3, 1), (1, 2), (1, -5)], "k bigint, v bigint")
    assert [tuple(r) for r in P.sort_pairs(df).collect()] == [(3, 1), (1, -5), (1, 2)]
    assert [tuple(r) for r in P.sort_pairs(df, ascending=(True, True)).collect()] == [(1, -5), (1, 2), (3, 1)]
