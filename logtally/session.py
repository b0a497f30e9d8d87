"""Where jobs keep their intermediate and output folders.

Jobs that write files, cut lineage or keep streaming progress place them
under the shared folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be visible to every executor (HDFS, object store, shared mount).
Only a local-mode session without that setting gets a private temporary
folder, which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "logtally"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; ``DataFrame.checkpoint`` is pointed at it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{_SUBDIR}/{name}-{uuid.uuid4().hex}"
