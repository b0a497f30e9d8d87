"""The path-to-path jobs on text files written by the test: exact output bytes, order and save modes."""

from __future__ import annotations

import glob
import os

import pytest

from logtally.plans import jobs


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _read_all(out: str) -> list[str]:
    lines = []
    for p in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(p, encoding="utf-8", newline="").read().split("\n")[:-1]
    return lines


def test_word_count_job(spark, tmp_dir):
    a = _write(os.path.join(tmp_dir, "in", "a.txt"), "b a\tb\r\n\nc\n")
    b = _write(os.path.join(tmp_dir, "in2", "b.txt"), "a")
    out = os.path.join(tmp_dir, "wc")
    jobs.word_count(spark, [a, b], out)
    assert _read_all(out) == ["a\t2", "b\t2", "c\t1"]
    with pytest.raises(Exception):
        jobs.word_count(spark, [a], out)
    with pytest.raises(ValueError):
        jobs.word_count(spark, [a], os.path.join(tmp_dir, "in"))
    space = os.path.join(tmp_dir, "ws")
    jobs.word_count_space(spark, [a], space)
    assert _read_all(space) == ["\t1", "a\tb\t1", "b\t1", "c\t1"]


def test_event_count_job(spark, tmp_dir):
    log = _write(os.path.join(tmp_dir, "in", "e.log"), "login x\nlogin y\n nope\nalone\nLogin z\n")
    out = os.path.join(tmp_dir, "ev")
    jobs.event_count(spark, log, out)
    assert _read_all(out) == ["Login\t1", "login\t2"]


def test_traffic_jobs(spark, tmp_dir):
    # Subscriber numbers and volumes made up for the test.
    data = "18600000001 10 20\n18600000001 1 2\n13600000003 3000000000 1\n15000000006 2 3 4G\n18 1 1\n"
    src = _write(os.path.join(tmp_dir, "in", "flow.dat"), data)
    tab = os.path.join(tmp_dir, "tab")
    jobs.traffic_totals(spark, src, tab)
    assert _read_all(tab) == [
        "13600000003\t3000000000\t1\t3000000001",
        "15000000006\t2\t3\t5",
        "18\t1\t1\t2",
        "18600000001\t11\t22\t33",
    ]
    with pytest.raises(Exception):
        jobs.traffic_totals(spark, src, tab, value_sep=" ")
    jobs.traffic_totals(spark, src, tab, value_sep=" ", mode="overwrite")
    assert _read_all(tab)[0] == "13600000003\t3000000000 1 3000000001"
    areas = os.path.join(tmp_dir, "areas")
    jobs.traffic_by_area(spark, src, areas)
    assert _read_all(os.path.join(areas, "area=5")) == ["15000000006\t2 3 5", "18\t1 1 2"]
    assert _read_all(os.path.join(areas, "area=0")) == ["18600000001\t11 22 33"]
    before = _read_all(tab)
    bad = _write(os.path.join(tmp_dir, "bad", "flow.dat"), data + "x 1.5 2\n")
    with pytest.raises(Exception, match="malformed traffic line"):
        jobs.traffic_totals(spark, bad, tab, mode="overwrite")
    assert _read_all(tab) == before
    lenient = os.path.join(tmp_dir, "lenient")
    jobs.traffic_totals(spark, bad, lenient, skip_malformed=True)
    assert _read_all(lenient)[-1] == "18600000001\t11\t22\t33" and len(_read_all(lenient)) == 4
    fresh = os.path.join(tmp_dir, "fresh")
    with pytest.raises(Exception, match="malformed traffic line"):
        jobs.traffic_totals(spark, bad, fresh)
    assert not glob.glob(os.path.join(fresh, "part-*"))


def test_pair_sort_job(spark, tmp_dir):
    src = _write(os.path.join(tmp_dir, "in", "sort.txt"), "9 10\n10 1\n9 2\n9 2\n-1 0\n5 4294967296\n+5 00\n")
    out = os.path.join(tmp_dir, "sorted")
    jobs.pair_sort(spark, src, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _read_all(out) == ["10\t1", "9\t2", "9\t10", "5\t0", "5\t4294967296", "-1\t0"]
    jobs.pair_sort(spark, src, out, ascending=(True, True), num_files=3, mode="overwrite")
    assert _read_all(out) == ["-1\t0", "5\t0", "5\t4294967296", "9\t2", "9\t10", "10\t1"]


def test_command_line(spark, tmp_dir):
    from logtally.__main__ import main

    src = _write(os.path.join(tmp_dir, "in", "pairs.txt"), "1 2\n3 4\n1 2\n")
    out = os.path.join(tmp_dir, "cli")
    assert main(["pair-sort", "--ascending", src, out]) == 0
    assert _read_all(out) == ["1\t2", "3\t4"]
    assert main(["pair-sort", src]) == 2
    assert main(["no-such-job", src, out]) == 2
    bad = _write(os.path.join(tmp_dir, "bad", "pairs.txt"), "1,2\n")
    assert main(["pair-sort", bad, os.path.join(tmp_dir, "cli2")]) == 1
    assert main(["--skip-malformed", "pair-sort", bad, os.path.join(tmp_dir, "cli3")]) == 0


def test_number_of_files_on_the_command_line(spark, tmp_dir):
    from logtally.__main__ import main

    text = os.path.join(tmp_dir, "words.txt")
    with open(text, "w") as f:
        f.write("\n".join(f"w{i}" for i in range(200)))
    out = os.path.join(tmp_dir, "counts")
    assert main(["word-count", "--files", "3", text, out]) == 0
    assert sum(name.startswith("part-") for name in os.listdir(out)) == 3
