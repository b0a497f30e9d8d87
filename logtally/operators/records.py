"""Typed records from raw lines: traffic logs, integer pairs and application events.

Every parser returns the raw line's key columns plus typed fields and a
``reason`` column that is null for a valid line.  Callers choose one of three
policies:

* ``valid_only``    drop malformed lines silently;
* ``quarantined``   keep only the malformed ones, with their reason;
* ``fail_on_malformed``  raise on the first malformed line, even when a later
  projection or ``count()`` would prune the failing columns away.

Lines are cut at every single space U+0020, so a doubled space yields an
empty field and a TAB stays inside its field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.numbers import strict_long
from logtally.functions.time import event_timestamp

LINE_KEY = ("src_file", "line_no")


def _keep(df: DataFrame, keep: tuple[str, ...]) -> list[str]:
    return [c for c in keep if c in df.columns]


def _fields(col: str, limit: int) -> Column:
    """The first ``limit - 1`` space-cut fields, the rest of the line kept whole as the last element.

    Fields after the ones a parser reads are never cut, so a long trailing
    attribute costs one copy instead of a split.
    """
    return F.split(F.col(col), " ", limit)


def parse_traffic(df: DataFrame, col: str = "line", keep: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Traffic record ``MSISDN UP DOWN [extra...]`` into ``msisdn string, up bigint, down bigint, reason``.

    ``reason`` is ``null`` (valid), ``'null'`` (null line), ``'fields'`` (fewer
    than three fields; an empty line has one), ``'up'`` or ``'down'`` (that
    field is not a strict 64-bit integer).  ``msisdn`` is field 1 as exact
    text, possibly empty.  Typed values are null on malformed lines.
    """
    f = _fields(col, 4)
    up = strict_long(F.get(f, 1))
    down = strict_long(F.get(f, 2))
    reason = (
        F.when(F.col(col).isNull(), F.lit("null"))
        .when(F.size(f) < 3, F.lit("fields"))
        .when(up.isNull(), F.lit("up"))
        .when(down.isNull(), F.lit("down"))
    )
    return df.select(
        *_keep(df, keep),
        F.col(col).alias("line"),
        F.get(f, 0).alias("msisdn"),
        up.alias("up"),
        down.alias("down"),
        reason.alias("reason"),
    )


def parse_pairs(df: DataFrame, col: str = "line", keep: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Integer pair ``K V [extra...]`` into ``k bigint, v bigint, reason``.

    ``reason`` is ``'null'``, ``'fields'`` (one field), ``'k'`` or ``'v'``;
    ``'+5'`` and ``'05'`` both read as 5.
    """
    f = _fields(col, 3)
    k = strict_long(F.get(f, 0))
    v = strict_long(F.get(f, 1))
    reason = (
        F.when(F.col(col).isNull(), F.lit("null"))
        .when(F.size(f) < 2, F.lit("fields"))
        .when(k.isNull(), F.lit("k"))
        .when(v.isNull(), F.lit("v"))
    )
    return df.select(
        *_keep(df, keep),
        F.col(col).alias("line"),
        k.alias("k"),
        v.alias("v"),
        reason.alias("reason"),
    )


def parse_events(df: DataFrame, col: str = "line", keep: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Log line ``EVENT TIMESTAMP [HOST [user=U [ms=N ...]]]`` into ``event, ts, host, user, ms, reason``.

    Valid when the first space is not the first character and field 2 is a
    ``YYYY-MM-DDTHH:MM:SS.fffZ`` naming a real UTC instant.  ``host`` is field
    3 (null when absent); ``user`` is the text after ``user=`` when field 4
    starts with it and is longer, else null; ``ms`` is the strict integer
    after ``ms=`` in field 5, else null.
    """
    f = _fields(col, 5)
    line = F.col(col)
    ts = event_timestamp(F.get(f, 1))
    field4 = F.get(f, 3)
    user = F.when(
        F.startswith(field4, F.lit("user=")) & (F.length(field4) > 5), F.substring(field4, 6, 1 << 30)
    )
    field5 = F.substring_index(F.get(f, 4), " ", 1)
    ms = F.when(F.startswith(field5, F.lit("ms=")), strict_long(F.substring(field5, 4, 1 << 30)))
    reason = (
        F.when(line.isNull(), F.lit("null"))
        .when(F.instr(line, " ") <= 1, F.lit("event"))
        .when(ts.isNull(), F.lit("ts"))
    )
    return df.select(
        *_keep(df, keep),
        line.alias("line"),
        F.get(f, 0).alias("event"),
        ts.alias("ts"),
        F.get(f, 2).alias("host"),
        user.alias("user"),
        ms.alias("ms"),
        reason.alias("reason"),
    )


def valid_only(parsed: DataFrame) -> DataFrame:
    """Valid rows, without the ``line`` and ``reason`` columns."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed rows: the key columns, the raw ``line`` and its ``reason``."""
    keys = _keep(parsed, LINE_KEY)
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def fail_on_malformed(parsed: DataFrame, what: str = "line") -> DataFrame:
    """Valid rows; any malformed row fails the job when the plan runs.

    The check is a filter on ``assert_true`` so that it survives column
    pruning: ``count()`` or a projection of the text columns still validates
    every line.
    """
    where = F.lit("")
    if "src_file" in parsed.columns and "line_no" in parsed.columns:
        where = F.concat(F.lit(" at "), F.col("src_file"), F.lit(":"), F.col("line_no").cast("string"))
    msg = F.concat(
        F.lit(f"malformed {what} ("), F.coalesce(F.col("reason"), F.lit("")), F.lit(")"), where
    )
    checked = parsed.where(F.assert_true(F.col("reason").isNull(), msg).isNull())
    return checked.drop("line", "reason")


def strict_traffic_records(df: DataFrame, col: str = "line") -> DataFrame:
    """Every line as ``(msisdn, up, down)``; the job fails on the first malformed line."""
    return fail_on_malformed(parse_traffic(df, col), "traffic line").select("msisdn", "up", "down")


def strict_pair_records(df: DataFrame, col: str = "line") -> DataFrame:
    """Every line as ``(k, v)``; the job fails on the first malformed line."""
    return fail_on_malformed(parse_pairs(df, col), "pair line").select("k", "v")


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per landed line ``(src_file, line_no)``.

    Rows with an equal line key are identical copies (a file delivered
    twice, or the same landed row read twice), so removing whole-row
    duplicates keeps exactly one row per key.  Copies lie far apart, so
    looking for them before the exchange finds next to none and holds a whole
    input split in memory.  The rows are dealt by line key first, which
    spreads them evenly even when one subscriber or file dominates, and each
    task holds one part of them.
    """
    key = [c for c in LINE_KEY if c in df.columns]
    return (df.repartition(*key) if key else df).distinct()
