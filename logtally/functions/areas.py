"""Home area of a subscriber number, decided by its first three characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in prefix-to-area mapping of the traffic jobs.  Area 4 is never produced.
HOME_AREAS = {"186": 0, "136": 1, "137": 2, "183": 3}

# Area of every number whose prefix is not in the mapping, and of numbers
# shorter than three characters.
OTHER_AREA = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_prefix(msisdn: str | Column) -> Column:
    """First three characters of the number, or the whole number when shorter."""
    return F.substring(_col(msisdn), 1, 3)


def home_area(msisdn: str | Column, areas: dict[str, int] | None = None, default: int = OTHER_AREA) -> Column:
    """Area of a number by exact comparison of its first three characters.

    The mapping is a handful of constants, so it is evaluated as a CASE
    expression inside the stage instead of a join.
    """
    mapping = HOME_AREAS if areas is None else areas
    c = _col(msisdn)
    prefix = number_prefix(c)
    expr = None
    for p, a in mapping.items():
        cond = prefix == F.lit(p)
        expr = F.when(cond, F.lit(a)) if expr is None else expr.when(cond, F.lit(a))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")
