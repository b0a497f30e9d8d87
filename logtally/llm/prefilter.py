"""Keep the rows whose id may be wanted, before a join has to move their texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

# Bits of the filter: 8 MiB where the number of ids is not known.
FILTER_BITS = 1 << 26
BITS_PER_ID = 16
# Largest filter, 64 MiB.  More ids than fit only make it let more rows through.
MOST_BITS = 1 << 29
_BUCKET_BITS = 8 * 4096


def maybe_in(df: DataFrame, column: str, ids: DataFrame, count: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in the only column of ``ids``.

    Every wanted row stays; a small share of others may stay too, so an exact
    join follows.  The filter is one bit per hashed id in a bitmap, which is
    all that passes through the driver; its size follows ``count``, the number
    of ids, where that is given.
    """
    (wanted,) = ids.columns
    size = FILTER_BITS if count is None else min(MOST_BITS, max(_BUCKET_BITS, 1 << (BITS_PER_ID * count).bit_length()))
    slot = F.pmod(F.xxhash64(F.col(wanted).cast("long")), F.lit(size)) + 1
    parts = (
        ids.select(slot.alias("slot"))
        .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
        .collect()
    )
    bitmap = np.zeros(size // 8, np.uint8)
    for bucket, bits in parts:
        at = (bucket - 1) * _BUCKET_BITS // 8
        bitmap[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def known(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    own = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(size))
    return df.where(known(own))


def with_texts(pairs: DataFrame, texts: DataFrame, count: int | None = None) -> DataFrame:
    """``pairs`` (columns ``a, b`` and others) with the texts of both ends as ``text_a, text_b``.

    ``texts`` has ``id, text``.  An id with several texts gives a row for each.
    ``count`` is the number of pairs, where it is known.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    near = maybe_in(texts, "id", ends, None if count is None else 2 * count)
    return pairs.join(near.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        near.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
