"""Tokenising and line-splitting expressions.

Two token rules exist side by side:

* *words*: maximal runs of characters other than space, TAB, LF, CR and form
  feed.  Vertical tab, NBSP, U+3000, U+2028 and U+0085 are ordinary
  characters.  A word is never empty.
* *space tokens*: the line cut at every single space U+0020.  Leading and inner
  empty tokens are kept, trailing ones dropped; an empty line is one empty
  token and a line of only spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that end a word; every other character belongs to a word.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Line terminators of a text file: CRLF, a bare CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(line: str | Column) -> Column:
    """Array of the words of ``line``; null for a null line, empty when it has none."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def space_tokens(line: str | Column) -> Column:
    """Array of the tokens of ``line`` cut at every single space.

    ``rtrim`` removes only trailing U+0020, so the empty tokens after the last
    non-space character disappear while leading and inner ones stay.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def leading_event(line: str | Column) -> Column:
    """Text before the first space, or null when the line has no space or starts with one."""
    c = _col(line)
    return F.when(F.instr(c, " ") > 1, F.substring_index(c, " ", 1))


def split_text_lines(text: str | Column) -> Column:
    """Cut decoded file text into lines at LF, CRLF or a bare CR.

    Terminators are not part of lines, a final terminator does not start an
    extra line and an empty text has no lines.
    """
    c = _col(text)
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK_PATTERN, -1)
    )
