"""Strict integer parsing.

A number field is an optional ``+`` or ``-`` followed by ASCII digits only,
with a value inside the signed 64-bit range.  Spark's cast alone is too
lenient (it trims white space such as a trailing TAB), so the text form is
checked first; ``\\z`` is used because ``$`` also matches before a final line
terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing before or after.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(field: str | Column) -> Column:
    """The field as a bigint, or null when it is not a strict 64-bit integer."""
    c = _col(field)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def is_strict_long(field: str | Column) -> Column:
    """True when the field is a strict 64-bit integer; false (never null) otherwise."""
    return F.coalesce(strict_long(field).isNotNull(), F.lit(False))


def wide_sum(value: str | Column) -> Column:
    """Sum as a 38-digit number: no order of the rows makes a running sum overflow."""
    return F.sum(_col(value).cast("decimal(28,0)"))


def as_long(total: Column, what: str = "a sum") -> Column:
    """A wide total as a bigint; one outside the 64-bit range fails the job, a null stays null."""
    fits = total.isNull() | total.between(F.lit(str(-(1 << 63))).cast("decimal(38,0)"), F.lit(str((1 << 63) - 1)).cast("decimal(38,0)"))
    return F.when(fits, total.cast("bigint")).otherwise(F.raise_error(F.lit(f"{what} leaves the 64-bit range")).cast("bigint"))


def exact_sum(value: str | Column) -> Column:
    """64-bit sum that is delivered whenever it fits, whatever the running sums, and else fails the job."""
    return as_long(wide_sum(value), f"sum of {value}" if isinstance(value, str) else "a sum")
