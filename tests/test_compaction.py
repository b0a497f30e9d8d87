"""Packing made-up files into containers and reading them back."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from logtally.operators import compaction

SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)


def tree(spark, sizes):
    return spark.createDataFrame([(f"/t/{i:03}", TIME, n, bytes([i % 7]) * n) for i, n in enumerate(sizes)], SCHEMA)


@pytest.mark.parametrize("sizes", [[random.Random(5).choice([0, 1, 40, 99, 100, 101, 350]) for _ in range(150)], [100] * 20, [51] * 20, [0, 0], []])
def test_containers_stay_within_their_limits(spark, sizes):
    rows = compaction.assign_containers(tree(spark, sizes).select("path", "length"), limit=100, bands=4).collect()
    held = defaultdict(list)
    for path, container in rows:
        held[container].append(sizes[int(path[3:])])
    assert len({r.path for r in rows}) == len(rows) == len(sizes)
    assert all(sum(part) <= 100 or len(part) == 1 for part in held.values())
    assert len(held) <= 2 * sum(sizes) / 100 + 1


def test_files_are_read_back_and_replaced(spark, tmp_dir, monkeypatch):
    def facts(df):
        return sorted((r.path, r.length, bytes(r.content)) for r in df.collect())

    assert compaction.read_packed(spark, tmp_dir).count() == 0
    first, second = tree(spark, [5, 0, 300, 60, 60]), tree(spark, [7, 80])
    compaction.pack_files(first, tmp_dir, limit=100)
    assert facts(compaction.read_packed(spark, tmp_dir)) == facts(first)
    one = compaction.read_packed_file(spark, tmp_dir, "/t/002")
    assert facts(one) == [("/t/002", 300, b"\2" * 300)] and len(one.inputFiles()) >= 1
    assert compaction.read_packed_file(spark, tmp_dir, "/t/777").count() == 0
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="2 files"):
        patch.setattr(compaction, "changed_files", lambda files, stored: files)
        compaction.pack_files(second, tmp_dir, limit=100)
    assert facts(compaction.read_packed(spark, tmp_dir)) == facts(first)
    compaction.pack_files(second, tmp_dir, limit=100)
    assert facts(compaction.read_packed(spark, tmp_dir)) == facts(second)


def test_changed_files_are_found(spark):
    files = tree(spark, [3, 4, 5])
    other = files.where("path <> '/t/001'").unionByName(spark.createDataFrame([("/t/001", TIME, 4, b"abcd")], SCHEMA))
    assert compaction.changed_files(files, files).count() == 0
    assert [r.path for r in compaction.changed_files(files, other.unionByName(other.limit(0))).collect()] == ["/t/001"]
