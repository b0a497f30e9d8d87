"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from logtally.functions.areas import HOME_AREAS, OTHER_AREA, home_area, number_prefix
from logtally.functions.numbers import is_strict_long, strict_long
from logtally.functions.text import (
    WORD_PATTERN,
    leading_event,
    space_tokens,
    split_text_lines,
    word_tokens,
)
from logtally.functions.time import event_timestamp, utc_day, utc_hour

__all__ = [
    "HOME_AREAS",
    "OTHER_AREA",
    "WORD_PATTERN",
    "event_timestamp",
    "home_area",
    "is_strict_long",
    "leading_event",
    "number_prefix",
    "space_tokens",
    "split_text_lines",
    "strict_long",
    "utc_day",
    "utc_hour",
    "word_tokens",
]
