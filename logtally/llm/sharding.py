"""Split a table into shards of equal size by a histogram sort.

Rows are ordered by a hash of their text.  The exact bytes below a set of
candidate keys are counted over all partitions, the stretches around the
wanted borders are probed more finely until every border is close enough, and
only then are the rows exchanged, once, by the borders found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import checkpoint_root

# Candidate keys counted per stretch and pass.
PROBES = 1024
# Bytes of text that one task receives in the exchange.
PART_BYTES = 256 << 20
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


@dataclass
class _Border:
    """A border wanted after ``target`` bytes; known to lie between keys ``low`` and ``high``."""

    target: int
    low: int
    high: int
    below: int  # bytes of keys under low
    text_key: int | None = None  # set while one text is split by its ids
    at: int | None = None


def shard_by_bytes(
    documents: DataFrame,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: tuple[str, ...] = (),
    tolerance: float = 0.01,
) -> DataFrame:
    """Every row as ``<id>, size, text_crc32, shard, slot`` and the columns in ``carry``.

    ``size`` is the UTF-8 bytes of the text plus 1; a null text has none, and
    the CRC-32 of an empty one.  ``slot`` counts a shard's rows from 0 without
    gaps.  Equal texts share a shard, unless together they are larger than an
    equal share of all bytes: then they are divided by id (rows alike in text
    and id can't be).  A border lies within ``tolerance`` of an equal share of
    its place, or at the nearer end of the equal texts around that place.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64(F.col(id_column), F.lit(1)).alias("id_key"),
        F.struct(*carry).alias("carried") if carry else F.lit(None).cast("int").alias("carried"),
    )
    # What is carried moves only once the borders are known.
    keys = rows.select("size", "text_key", "id_key").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    shard = F.lit(0)
    for b in _find_borders(keys, total, shards, tolerance):
        after = F.col("text_key") >= b.at if b.text_key is None else (F.col("text_key") > b.text_key) | (
            (F.col("text_key") == b.text_key) & (F.col("id_key") >= b.at)
        )
        shard = shard + after.cast("int")

    # A shard goes to several tasks; ids deal its rows to them, so copies of one text don't crowd a task.
    parts = -(-total // (shards * PART_BYTES)) or 1
    part = (shard * parts + F.pmod("id_key", F.lit(parts))).cast("int")
    in_order = Window.partitionBy(F.floor(F.col("part") / parts)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = keys.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("start"))
    # The lower 33 bits of this id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = (
        rows.withColumn("part", part)
        .repartitionById(shards * parts, "part")
        .sortWithinPartitions("part", "id_key", "text_key", "id")
        .withColumn("place", place)
    )
    # One row for every 256 MiB of text at most, and one for each shard.
    slots = placed.join(F.broadcast(starts), "part")
    return slots.select(
        F.col("id").alias(id_column),
        "size",
        F.col("crc").alias("text_crc32"),
        F.floor(F.col("part") / parts).cast("int").alias("shard"),
        (F.col("place") + F.col("start")).alias("slot"),
        *(F.col("carried")[c].alias(c) for c in carry),
    )


def _find_borders(rows: DataFrame, total: int, shards: int, tolerance: float) -> list[_Border]:
    slack = tolerance * total / shards
    borders = [_Border(total * i // shards, _LOW, _HIGH, 0) for i in range(1, shards)]
    while open_ones := [b for b in borders if b.at is None]:
        stretches = sorted({(b.text_key, b.low, b.high) for b in open_ones}, key=str)
        counted = _histograms(rows, stretches)
        for b in open_ones:
            sizes = counted[stretches.index((b.text_key, b.low, b.high))]
            _narrow(b, sizes, slack, total / shards)
    return borders


def _width(low: int, high: int) -> int:
    """Keys between two probes of a stretch."""
    return max(1, -(-(high - low + 1) // PROBES))


def _histograms(rows: DataFrame, stretches: list[tuple]) -> list[dict[int, int]]:
    """Exact bytes between neighbouring probes of each stretch; at most ``PROBES`` numbers for each."""
    probes = []
    for i, (text_key, low, high) in enumerate(stretches):
        key = F.col("text_key" if text_key is None else "id_key")
        inside = key.between(low, high) if text_key is None else (F.col("text_key") == text_key) & key.between(low, high)
        # Halved first, so that the difference of two keys fits 64 bits.
        wide = high - low >= 1 << 62
        step = _width(low, high)
        nth = _floor(F.shiftright(key, 11) - (low >> 11), step >> 11) if wide else _floor(key - low, step)
        probes.append(F.when(inside, F.struct(F.lit(i).alias("stretch"), nth.alias("nth"))))
    hits = rows.select("size", F.explode(F.array_compact(F.array(*probes))).alias("hit"))
    found: list[dict[int, int]] = [{} for _ in stretches]
    for r in hits.groupBy("hit").agg(F.sum("size").alias("size")).collect():
        found[r.hit.stretch][r.hit.nth] = r["size"]
    return found


def _floor(value: Column, step: int) -> Column:
    return F.call_function("div", value, F.lit(step)) if step > 1 else value.cast("long")


def _narrow(b: _Border, sizes: dict[int, int], slack: float, share: float) -> None:
    """Set the border at a probe that is close enough, or go on between the two around it."""
    step, below = _width(b.low, b.high), b.below
    nth = 0
    for nth, size in sorted(sizes.items()):
        if below + size >= b.target:
            break
        below += size
    else:
        b.at = b.high
        return
    low, high = b.low + nth * step, min(b.low + (nth + 1) * step - 1, b.high)
    before, after = b.target - below, below + size - b.target
    # One text is divided only if its copies exceed a shard, one id never.
    last = low == high and (b.text_key is not None or size <= share)
    if last or min(before, after) <= slack:
        b.at = low if before <= after or high == _HIGH else high + 1
    elif low < high:
        b.low, b.high, b.below = low, high, below
    elif b.text_key is None:
        b.text_key, b.low, b.high, b.below = low, _LOW, _HIGH, below
