"""Objects that every worker needs, sent once and kept between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

T = TypeVar("T")


def share(spark: SparkSession, thing: T) -> Callable[[], T]:
    """A function that returns ``thing`` inside tasks, unpacked once in each Python worker.

    The object travels with the code of its class, so executors need no copy
    of this package.  Callers see to it that its size is bounded.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(thing))

    def get() -> T:
        if not hasattr(packed, "unpacked"):
            packed.unpacked = cloudpickle.loads(packed.value)
        return packed.unpacked

    return get
