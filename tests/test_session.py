"""Scratch folders live under the session's checkpoint folder, fresh on every call."""

from __future__ import annotations

from logtally.session import checkpoint_root, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir()
