"""Mixed raw files imported into typed tables, checked against rows written by hand."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone

import pytest
from logtally.operators.tree_import import import_files, imported_files, read_imported
from logtally.plans import files as plans
from logtally.sources.tables import read_table

# A made-up tree: the same lines mean other things in files of another kind.
TREE = {
    "/in/a.dat": b"13600000001 5 -7 4G\r\nmsisdn up down\r\n 1 +02\r\n",
    "/in/b.dat.gz": gzip.compress(b"137 1 1"),
    "/in/app.log": b"login 2026-03-01T00:00:00.001Z h1 user=ann ms=5\nlogin 2026-02-30T00:00:00.000Z h1\n x\n",
    "/in/_run/t.txt": b"login 2026-03-01T00:00:00.001Z\n\nlast",
    "/in/empty.txt": b"",
    "/in/_SUCCESS": b"",
    "/in/.x.dat": b"1 2 3",
    "/in/image.png": b"1 2 3",
    "/in/a.dat.tmp": b"1 2 3",
}


def stored(spark, tree: dict[str, bytes]):
    rows = [(p, datetime(2026, 3, 1, tzinfo=timezone.utc), len(b), bytearray(b)) for p, b in tree.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def table(spark, path, name):
    return sorted(tuple(r) for r in read_imported(spark, path, name).collect())


def audit(spark, path):
    return {r.path: (r.kind, r.lines, r.loaded, r.rejected) for r in imported_files(spark, path).collect()}


def test_every_table_gets_its_lines(spark, tmp_dir):
    out = f"{tmp_dir}/tables"
    import_files(spark, stored(spark, TREE), out)
    counts = {
        "/in/a.dat": ("traffic", 3, 2, 1),
        "/in/b.dat.gz": ("traffic", 1, 1, 0),
        "/in/app.log": ("event", 3, 1, 2),
        "/in/_run/t.txt": ("text", 3, 3, 0),
        "/in/empty.txt": ("text", 0, 0, 0),
    }
    assert audit(spark, out) == counts
    traffic = [("/in/a.dat", 1, "13600000001", 5, -7), ("/in/a.dat", 3, "", 1, 2), ("/in/b.dat.gz", 1, "137", 1, 1)]
    assert table(spark, out, "traffic") == traffic
    ((path, line_no, event, _, *rest),) = table(spark, out, "event")
    assert (path, line_no, event, *rest) == ("/in/app.log", 1, "login", "h1", "ann", 5)
    assert [r[1:] for r in table(spark, out, "text")] == [(1, "login 2026-03-01T00:00:00.001Z"), (2, ""), (3, "last")]
    bad = [("/in/a.dat", 2, "traffic", "msisdn up down", "up"), ("/in/app.log", 2, "event", "login 2026-02-30T00:00:00.000Z h1", "ts"), ("/in/app.log", 3, "event", " x", "event")]
    assert table(spark, out, "quarantine") == bad

    # Again, with one file changed, one emptied and the others not delivered: only their rows change.
    import_files(spark, stored(spark, {"/in/a.dat": b"9 9 9\nbad", "/in/_run/t.txt": b""}), out)
    assert audit(spark, out) == counts | {"/in/a.dat": ("traffic", 2, 1, 1), "/in/_run/t.txt": ("text", 0, 0, 0)}
    assert table(spark, out, "traffic") == [("/in/a.dat", 1, "9", 9, 9), traffic[2]] and table(spark, out, "text") == []
    assert table(spark, out, "quarantine") == [("/in/a.dat", 2, "traffic", "bad", "fields"), *bad[1:]]


def test_empty_tree_and_stopped_run(spark, tmp_dir, monkeypatch):
    out = f"{tmp_dir}/tables"
    import_files(spark, stored(spark, TREE).limit(0), out)
    assert audit(spark, out) == {} and table(spark, out, "traffic") == []
    import_files(spark, stored(spark, TREE), out)
    before = audit(spark, out), table(spark, out, "traffic")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("logtally.sinks.tables.write_version", stop)
        import_files(spark, stored(spark, {"/in/a.dat": b"1 1 1"}), out)
    assert (audit(spark, out), table(spark, out, "traffic")) == before
    import_files(spark, stored(spark, TREE), out)
    assert (audit(spark, out), table(spark, out, "traffic")) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_match_reading_the_lines(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {r.path: r.lines for r in plans.raw_tree_import(spark, folder).collect()}
    lines = {r.path: r.lines for r in plans.file_line_counts(spark, folder).collect()}
    kinds = (".dat", ".log", ".txt")
    assert found == {p: n for p, n in lines.items() if p.removesuffix(".gz").endswith(kinds)} and found
    assert read_table(spark, folder, "file_store").count() > len(found)
