"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Log timestamp form: 2026-03-01T13:41:22.416Z (ASCII digits, milliseconds, UTC).
EVENT_TS_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
EVENT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of the instant."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def event_timestamp(field: str | Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS.fffZ`` into a timestamp; null unless the form is exact and the instant real."""
    c = _col(field)
    return F.when(c.rlike(EVENT_TS_SHAPE), F.try_to_timestamp(c, F.lit(EVENT_TS_FORMAT)))
