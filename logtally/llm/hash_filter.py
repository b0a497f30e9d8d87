"""A bitmap of hashed keys that tells tasks which rows can be left out early."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

BITS_PER_KEY = 16
# Largest bitmap, 64 MiB.  More keys than fit only make it let more rows through.
MOST_BITS = 1 << 29
_BUCKET_BITS = 8 * 4096


class HashFilter:
    """Every key that was put in is found; about one in sixteen others is found too."""

    def __init__(self, bitmap: np.ndarray) -> None:
        self.bitmap = bitmap

    def __contains__(self, key: int) -> bool:
        return bool(self.maybe(np.array([key], np.int64))[0])

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """Per 64-bit key whether it may have been put in."""
        at = keys.view(np.uint64) & np.uint64(8 * len(self.bitmap) - 1)
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def hash_filter(keys: DataFrame) -> HashFilter:
    """The filter of the only column of ``keys``, evenly spread 64-bit hashes; its size follows their number."""
    (key,) = keys.columns
    bits = min(MOST_BITS, max(_BUCKET_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))
    slot = F.col(key).bitwiseAND(F.lit(bits - 1)) + 1
    parts = (
        keys.select(slot.alias("slot"))
        .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
        .toLocalIterator()
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for bucket, part in parts:
        at = (bucket - 1) * _BUCKET_BITS // 8
        bitmap[at : at + len(part)] = np.frombuffer(part, np.uint8)
    return HashFilter(bitmap)
