"""Token rules, event extraction and counting on hand-written lines."""

from __future__ import annotations

import pytest

from logtally.functions.text import leading_event, space_tokens, split_text_lines, word_tokens
from logtally.operators import text as T

# (line, words, space tokens, leading event)
CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"], "a"),
    ("a  b", ["a", "b"], ["a", "", "b"], "a"),
    (" a b", ["a", "b"], ["", "a", "b"], None),
    ("a  ", ["a"], ["a"], "a"),
    ("a", ["a"], ["a"], None),
    ("", [], [""], None),
    ("   ", [], [], None),
    ("a\tb c", ["a", "b", "c"], ["a\tb", "c"], "a\tb"),
    ("a\fb", ["a", "b"], ["a\fb"], None),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"], None),
    ("Go, go", ["Go,", "go"], ["Go,", "go"], "Go,"),
    ("x\u00a0y\u3000z\u2028w\u0085v", ["x\u00a0y\u3000z\u2028w\u0085v"], ["x\u00a0y\u3000z\u2028w\u0085v"], None),
    ("end\r", ["end"], ["end\r"], None),
    ("login: 2026", ["login:", "2026"], ["login:", "2026"], "login:"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_token_rules(lines):
    got = {
        r.line_no: r
        for r in lines.select("line_no", word_tokens("line").alias("w"), space_tokens("line").alias("s"), leading_event("line").alias("e")).collect()
    }
    for i, (_, words, spaces, event) in enumerate(CASES):
        assert got[i].w == words, CASES[i]
        assert got[i].s == spaces, CASES[i]
        assert got[i].e == event, CASES[i]
    null_row = got[len(CASES)]
    assert null_row.w is None and null_row.s is None and null_row.e is None


def test_tokenize_rows_and_counts(lines):
    words = T.tokenize(lines, keep=("line_no",))
    expected = sum(len(c[1]) for c in CASES)
    assert words.count() == expected
    counts = {r.word: r.n for r in T.word_count(lines).collect()}
    assert counts["a"] == 8 and counts["b"] == 5 and "" not in counts
    assert sum(counts.values()) == expected


def test_space_counts_keep_empty_token(lines):
    counts = {r.word: r.n for r in T.word_count_space(lines).collect()}
    assert counts[""] == 3
    assert all(" " not in w for w in counts)
    assert sum(counts.values()) == sum(len(c[2]) for c in CASES)


def test_event_count_skips_silently(lines):
    counts = {r.event: r.n for r in T.event_count(lines).collect()}
    assert counts == {"a": 3, "a\tb": 1, "Go,": 1, "login:": 1}


def test_split_text_lines(spark):
    texts = ["a\nb", "a\r\nb\r\n", "a\rb\r", "", "\n", "a\n\n", "x\r\n\r\n", "single"]
    expected = [["a", "b"], ["a", "b"], ["a", "b"], [], [""], ["a", ""], ["x", ""], ["single"]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.l for r in df.select("i", split_text_lines("t").alias("l")).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_text_file_stats_and_repeats(spark):
    rows = [("f1", 1, "a b"), ("f1", 2, ""), ("f1", 3, None), ("f1", 4, " "), ("f2", 1, "a b"), ("f2", 2, "  "), ("f2", 3, "é")]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    stats = {r.src_file: r for r in T.text_file_stats(df).collect()}
    assert (stats["f1"].lines, stats["f1"].blank_lines, stats["f1"].words, stats["f1"].chars) == (4, 2, 3, 4)
    assert (stats["f2"].lines, stats["f2"].blank_lines, stats["f2"].words, stats["f2"].chars) == (3, 1, 3, 7)
    reps = T.repeated_lines(df).collect()
    assert [(r.line, r.n, r.files) for r in reps] == [("a b", 2, 2)]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    got = [(r.rank, r.word, r.n) for r in T.top_words(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_inverted_index_and_file_frequency(spark):
    rows = [("f2", 1, "x y x"), ("f1", 1, "x"), ("f1", 2, "z")]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    idx = {r.word: r.files for r in T.inverted_index(df).collect()}
    assert idx == {"x": ["f1", "f2"], "y": ["f2"], "z": ["f1"]}
    freq = {r.word: (r.files, r.n) for r in T.word_file_frequency(df).collect()}
    assert freq == {"x": (2, 3), "y": (1, 1), "z": (1, 1)}


def test_event_case_variants(spark):
    rows = [(1, "Login x"), (2, "login x"), (3, "LOGIN y"), (4, "logout x"), (5, "İx y")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r.lower_name: (r.spellings, r.n) for r in T.event_case_variants(df).collect()}
    assert got == {"login": (["LOGIN", "Login", "login"], 3)}
