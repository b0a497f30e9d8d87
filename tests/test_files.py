"""File trees: loading, text decoding rules, line counts, duplicate contents and directory sizes.

The decoding rules are checked against a plain-Python reading of the same
bytes (gzip, UTF-8 with replacement, byte-order mark, LF / CRLF / CR).
"""

from __future__ import annotations

import gzip
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logtally.operators import files as FO
from logtally.operators import text as T
from logtally.sources import files as S
from logtally.sources.lines import read_lines


def python_lines(path: str, data: bytes) -> list[str] | None:
    name = path.rsplit("/", 1)[-1]
    if name.startswith((".", "_")):
        return None
    if path.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError):
            return []
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


# A small tree covering the text rules; the bytes are made up for the test.
TREE = {
    "/t/a/lf.txt": b"one two\nthree\n",
    "/t/a/crlf.txt": b"x\r\ny\r\n\r\n",
    "/t/a/cr.txt": b"p\rq",
    "/t/a/bom.log": b"\xef\xbb\xbflogin 1\nlogout 2",
    "/t/b/bad.txt": b"ok \xff\xfe end\n\xe2\x82 cut",
    "/t/b/c/deep.log.gz": gzip.compress(b"view a\r\nview b\n"),
    "/t/b/empty.txt": b"",
    "/t/b/.hidden.txt": b"secret words",
    "/t/b/_SUCCESS": b"",
    "/t/b/copy.txt": b"one two\nthree\n",
    "/t/tmp.tmp": b"tmp line",
}


@pytest.fixture(scope="module")
def tree_table(spark):
    import datetime as dt

    rows = [(p, dt.datetime(2026, 3, 1), len(b), bytearray(b)) for p, b in TREE.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


def test_file_lines_follow_rules(tree_table):
    got = Counter((r.path, r.line) for r in S.file_lines(tree_table).collect())
    want = Counter()
    for p, b in TREE.items():
        for ln in python_lines(p, b) or []:
            want[(p, ln)] += 1
    assert got == want
    assert got[("/t/b/bad.txt", "ok �� end")] == 1
    assert got[("/t/a/bom.log", "login 1")] == 1


def test_line_counts_and_manifest(tree_table):
    counts = {r.path: r.lines for r in FO.line_counts(tree_table).collect()}
    assert counts["/t/b/empty.txt"] == 0 and counts["/t/a/crlf.txt"] == 3 and counts["/t/a/cr.txt"] == 2
    assert "/t/b/.hidden.txt" not in counts and "/t/b/_SUCCESS" not in counts
    man = {r.path: r.hidden for r in S.manifest(tree_table).collect()}
    assert len(man) == len(TREE) and man["/t/b/_SUCCESS"] and man["/t/b/.hidden.txt"] and not man["/t/tmp.tmp"]
    loadable = {r.path for r in FO.loadable_files(tree_table).collect()}
    assert loadable == {p for p, b in TREE.items() if b and not p.rsplit("/", 1)[-1].startswith((".", "_"))}


def test_duplicates_and_directories(tree_table):
    dups = {r.path: r.group_path for r in FO.duplicate_contents(tree_table).collect()}
    assert dups == {"/t/a/lf.txt": "/t/a/lf.txt", "/t/b/copy.txt": "/t/a/lf.txt"}
    dirs = {r.dir: (r.files, r.bytes) for r in FO.directory_sizes(tree_table).collect()}
    assert dirs["/t"] == (len(TREE), sum(len(b) for b in TREE.values()))
    assert dirs["/t/b/c"] == (1, len(TREE["/t/b/c/deep.log.gz"]))
    assert set(dirs) == {"/t", "/t/a", "/t/b", "/t/b/c"}


def test_log_filter_and_event_counts(tree_table):
    logs = tree_table.where(FO.is_log_file())
    counts = {r.event: r.n for r in T.event_count(S.file_lines(logs)).collect()}
    assert counts == {"login": 1, "logout": 1, "view": 2}


def test_read_files_walks_a_real_tree(spark, tmp_dir):
    for p, b in TREE.items():
        full = os.path.join(tmp_dir, p.lstrip("/"))
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(b)
    df = S.read_files(spark, tmp_dir)
    got = {r.path: bytes(r.content) for r in df.collect()}
    want = {p: b for p, b in TREE.items() if b and not p.rsplit("/", 1)[-1].startswith((".", "_"))}
    assert got == want
    assert {r.path for r in df.select("path", "length").collect()} == set(want)


def test_read_lines_from_text_paths(spark, tmp_dir):
    a = os.path.join(tmp_dir, "a")
    os.makedirs(a)
    with open(os.path.join(a, "x.txt"), "wb") as f:
        f.write(b"l1\r\nl2\n\xffz")
    with open(os.path.join(a, "_skip"), "wb") as f:
        f.write(b"never")
    lines = [r.line for r in read_lines(spark, [a, a]).collect()]
    assert sorted(lines) == sorted(["l1", "l2", "�z"] * 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_store_against_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    table = pq.read_table(os.path.join(folder, "file_store.parquet")).to_pylist()
    want = Counter()
    counts = {}
    for row in table:
        got = python_lines(row["path"], row["content"])
        if got is None:
            continue
        counts[row["path"]] = len(got)
        for ln in got:
            want[(row["path"], ln)] += 1
    files = spark.read.parquet(os.path.join(folder, "file_store.parquet"))
    assert Counter((r.path, r.line) for r in S.file_lines(files).collect()) == want
    assert {r.path: r.lines for r in FO.line_counts(files).collect()} == counts


def test_read_lines_gzip_cr_and_missing_path(spark, tmp_dir):
    d = os.path.join(tmp_dir, "in")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt.gz"), "wb") as f:
        f.write(gzip.compress(b"g1\ng2\n"))
    with open(os.path.join(d, "b.txt"), "wb") as f:
        f.write(b"c1\rc2\r\nlast")
    lines = sorted(r.line for r in read_lines(spark, d).collect())
    assert lines == ["c1", "c2", "g1", "g2", "last"]
    with pytest.raises(Exception):
        read_lines(spark, os.path.join(tmp_dir, "missing")).collect()


def test_walk_finds_visible_files_below_hidden_folders(spark, tmp_dir):
    names = ["a/x.txt", "a/_dir/y.txt", "a/_dir/.deep/z.txt", "a/.h/w.txt", "_SUCCESS", "a/.hidden", "_p=1/v.txt", "_p=1/_q", "a/_metadata/u.txt"]
    for name in names:
        path = os.path.join(tmp_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(name)
    found = {r.path: bytes(r.content).decode() for r in S.read_files(spark, tmp_dir).collect()}
    assert found == {f"/{n}": n for n in names if os.path.basename(n)[0] not in "._"}
    assert S.read_files(spark, tmp_dir).count() == len(found)


def test_tasks_walk_the_branches_of_a_large_tree(spark, tmp_dir):
    names = [f"n{i}/d/{folder}/x.txt" for i in range(40) for folder in ("e", ".h", "_q/_r", "_k=1")]
    for name in names:
        path = os.path.join(tmp_dir, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as f:
            f.write(name)
    spark.sparkContext.setJobGroup("walk", "hidden folders")
    found = S._hidden_folders(spark, f"file:{tmp_dir}")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(found) == sorted(f"file:{tmp_dir}/n{i}/d/{h}" for i in range(40) for h in (".h", "_q", "_q/_r"))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("walk")
    assert {r.path for r in S.read_files(spark, tmp_dir).collect()} == {f"/{n}" for n in names}
