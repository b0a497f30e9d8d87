"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in bytes of its values, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def lookup_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df`` (as text), plus 8 per value: an upper-end size of the table."""
    per_row = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in df.columns),
        F.lit(0),
    )
    return int(df.agg(F.sum(per_row)).first()[0] or 0)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup only when it is small.

    The size of the lookup side is measured first (one aggregate over the
    small side only).  Up to ``max_bytes`` it is broadcast, so the big side
    is never shuffled; above it the join falls back to a shuffled join, with
    adaptive execution free to split skewed partitions.
    """
    side = F.broadcast(small) if lookup_bytes(small) <= max_bytes else small
    return big.join(side, on=on, how=how)
