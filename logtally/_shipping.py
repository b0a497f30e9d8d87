"""Let Python code that runs inside Spark tasks travel with the task.

Modules that define Pandas UDFs or ``mapInPandas`` functions call
``ship_with_tasks(__name__)``; cloudpickle then serialises their functions by
value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
