"""Invariants on generated input: counts add up and results do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtally.operators import records as R
from logtally.operators import text as T
from logtally.operators import traffic as TR

# Generated text mixes separators, look-alike separators and empty lines.
CHARS = st.sampled_from(["a", "b", "\u00e9", " ", "\t", "\f", "\r", "\u000b", "\u00a0", "\u3000", "\u2028", "\u0085"])
LINES = st.lists(st.one_of(st.none(), st.text(CHARS, max_size=12)), min_size=1, max_size=25)

# Generated traffic lines: made-up numbers, some malformed.
NUMBER = st.one_of(st.integers(-(2**40), 2**40).map(str), st.sampled_from(["+7", "007", "x", "", "1.5", "9223372036854775808"]))
MSISDN = st.sampled_from(["18600000001", "13600000002", "137", "18", "", "99912345678"])
TRAFFIC = st.lists(st.tuples(MSISDN, NUMBER, NUMBER).map(lambda t: " ".join(t)), min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, lines):
    rows = [("f", i + 1, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


@SETTINGS
@given(lines=LINES)
def test_word_counts_add_up_and_ignore_partitioning(spark, lines):
    df = _frame(spark, lines)
    expected = sum(len(re.findall(r"[^ \t\n\r\f]+", ln)) for ln in lines if ln is not None)
    one = {r.word: r.n for r in T.word_count(df.repartition(1)).collect()}
    many = {r.word: r.n for r in T.word_count(df.repartition(5)).collect()}
    assert one == many
    assert sum(one.values()) == expected
    spaces = {r.word: r.n for r in T.word_count_space(df.repartition(3)).collect()}
    assert all(" " not in w for w in spaces)


@SETTINGS
@given(lines=TRAFFIC)
def test_traffic_totals_invariants(spark, lines):
    df = _frame(spark, lines)
    parsed = R.parse_traffic(df)
    valid = R.valid_only(parsed)
    assert valid.count() + R.quarantined(parsed).count() == len(lines)
    totals = TR.traffic_totals_by_area(valid.repartition(4)).collect()
    again = TR.traffic_totals_by_area(valid.repartition(1)).collect()
    assert sorted(map(tuple, totals)) == sorted(map(tuple, again))
    assert all(r.total == r.up + r.down for r in totals)
    assert len({r.msisdn for r in totals}) == len(totals)
    assert sum(r.up for r in totals) == sum(r.up for r in valid.collect())
