"""Replace personal data by keyed pseudonyms of the same format.

Each value found is validated (check digits, calendar, octet range), numbered
within its format and moved to another number of that format by a keyed
Feistel permutation.  The same value therefore gets the same pseudonym in
every document, different values never meet, and cards, bank accounts and
dates stay valid ones.  Only the holder of the key can undo it.
"""

from __future__ import annotations

import re
import secrets
import string
from collections.abc import Callable
from datetime import date
from functools import reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

KEY_SETTING = "spark.logtally.pseudonym.key"
_ROUNDS = 8
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``: a keyed permutation of ``range(size)``, different for each ``kind``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(_ROUNDS):
            seed = right.to_bytes(width, "big") + f"{turn}/{size}/{kind}".encode()
            made = int.from_bytes(blake2b(seed, key=key, digest_size=min(64, width + 8)).digest(), "big")
            left, right = right, left ^ made & mask
        value = left << half | right
        if value < size:  # else outside the format: walk on until inside
            return value


def scramble(text: str, key: bytes, kind: str) -> str:
    """Permute the ASCII letters and digits of ``text``, each within its class; the rest stays."""
    classes = [next((c for c in _CLASSES if x in c), None) for x in text]
    sizes = [len(c) for c in classes if c]
    if not sizes:
        return text
    value = reduce(lambda v, xc: v * len(xc[1]) + xc[1].index(xc[0]), [(x, c) for x, c in zip(text, classes) if c], 0)
    value = permute(value, reduce(lambda a, b: a * b, sizes), key, kind)
    out = []
    for x, c in zip(reversed(text), reversed(classes)):
        if c:
            value, at = divmod(value, len(c))
            x = c[at]
        out.append(x)
    return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(payload))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(left), shape)


def _email(m: re.Match, key: bytes) -> str:
    name, _, host = m[0].rpartition("@")
    owner, _, top = host.rpartition(".")
    return f"{scramble(name, key, 'mailbox')}@{scramble(owner, key, 'host')}.{top}"


def _card(m: re.Match, key: bytes) -> tuple[str, int] | None:
    # Any grouping will do where the digits stand alone, else only the usual ones.
    alone = not re.search(r"[0-9][ -]\Z", m.string[max(0, m.start() - 2) : m.start()])
    for found in (m if alone else None, *(shape.match(m.string, m.start()) for shape in CARD_SHAPES)):
        digits = re.sub(r"\D", "", found[0]) if found else ""
        if digits and luhn_digit(digits[:-1]) == digits[-1]:
            payload = scramble(digits[:-1], key, "card")
            return _refill(found[0], payload + luhn_digit(payload)), found.end()
    return None


def _phone(m: re.Match, key: bytes) -> str:
    digits = re.sub(r"\D", "", m["number"])
    if not 7 <= len(digits) <= 14:
        return m[0]
    return (m["country"] or "") + _refill(m["number"], scramble(digits, key, "phone"))


def _address(m: re.Match, key: bytes) -> str:
    octets = [int(x) for x in m[0].split(".")]
    if max(octets) > 255:
        return m[0]
    moved = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "address")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _date(m: re.Match, key: bytes) -> str:
    parts = [int(x) for x in re.findall(r"\d+", m[0])]
    year, month, day = parts if m["year_first"] else parts[::-1]
    try:
        at = date(year, month, day).toordinal() - _FIRST_DAY
    except ValueError:
        return m[0]
    if not 0 <= at <= _LAST_DAY - _FIRST_DAY:
        return m[0]
    moved = date.fromordinal(_FIRST_DAY + permute(at, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    return _refill(m[0], moved.strftime("%Y%m%d") if m["year_first"] else moved.strftime("%d%m%Y"))


def _account(m: re.Match, key: bytes) -> tuple[str, int] | None:
    # Words in capitals may follow the number, so it can end at each space.
    for end in (len(m[0]), *(space.start() for space in reversed(list(re.finditer(" ", m[0]))))):
        value = m[0][:end].replace(" ", "")
        if len(value) < SHORTEST_ACCOUNT:
            return None
        as_number = lambda bank, check: int("".join(str(int(c, 36)) for c in bank + value[:2] + check))
        if as_number(value[4:], value[2:4]) % 97 == 1:
            bank = scramble(value[4:], key, "account")
            moved = iter(f"{value[:2]}{98 - as_number(bank, '00') % 97:02d}{bank}")
            return re.sub(r"\S", lambda _: next(moved), m[0][:end]), m.start() + end
    return None


def _secret(m: re.Match, key: bytes) -> str:
    return scramble(m[0], key, "secret") if re.search(r"[0-9]", m[0]) else m[0]


Replace = Callable[[re.Match, bytes], tuple[str, int] | None]


def _whole(replace: Callable[[re.Match, bytes], str]) -> Replace:
    return lambda m, key: (replace(m, key), m.end())


def _plain(kind: str) -> Replace:
    return _whole(lambda m, key: scramble(m[0], key, kind))


# Shortest bank account number with country and check digits.
SHORTEST_ACCOUNT = 15
# Card numbers of 19, 16, 15 and 14 digits as they are grouped, or in one piece.
CARD_SHAPES = [
    re.compile(rf"{issuer}{groups}(?![A-Za-z0-9])")
    for issuer, groups in (
        ("(?:2[2-7]|[3-6][0-9])[0-9]{2}", "([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}\\1[0-9]{3}"),
        ("(?:2[2-7]|[3-6][0-9])[0-9]{2}", "([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}"),
        ("3[0-9]{3}", "([ -]?)[0-9]{6}\\1[0-9]{5}"),
        ("3[0-9]{3}", "([ -]?)[0-9]{6}\\1[0-9]{4}"),
    )
]

# Kinds in the order in which they are looked for, with the pattern that finds
# candidates and the function that validates one.  That gives the new value and
# where the old one ends, or None if no value starts here.
KINDS: dict[str, tuple[str, Replace]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _whole(_email)),
    "secret": (
        r"(?i:(?<=password)|(?<=passwd)|(?<=secret)|(?<=token)|(?<=api_key)|(?<=apikey))\s*[=:]\s*[\"']?[^\s\"']{8,}"
        r"|(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
        _whole(_secret),
    ),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _account),
    "card": (r"(?<![A-Za-z0-9.])[0-9](?:[ -]?[0-9]){12,18}(?![A-Za-z0-9])", _card),
    "date": (
        r"(?<![0-9./-])(?:(?P<year_first>[0-9]{4}-[0-9]{2}-[0-9]{2})|[0-9]{2}([./-])[0-9]{2}\2[0-9]{4})(?![0-9])",
        _whole(_date),
    ),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _whole(_address)),
    "national id": (r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", _plain("national id")),
    "phone": (
        r"(?<![0-9A-Za-z+])(?:(?P<country>\+[0-9]{1,3}[ .-]?)(?P<number>(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}))(?![0-9A-Za-z])"
        r"|(?<![0-9A-Za-z+])(?P<local>\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})(?![0-9A-Za-z-])",
        _whole(lambda m, key: _phone(m, key) if m["number"] else scramble(m[0], key, "phone")),
    ),
}


def pseudonymise_text(text: str | None, key: bytes, kinds: dict | None = None) -> tuple[str | None, dict[str, int]]:
    """The text with personal data replaced, and how many values of each kind were."""
    if not text or not re.search(r"[0-9@=:]", text):
        return text, {}
    counts: dict[str, int] = {}
    # Untouched stretches and new values in turn: later kinds only look at the former.
    pieces = [text]
    for kind, (pattern, replace) in (kinds or _compiled()).items():
        cut = []
        for i, piece in enumerate(pieces):
            at = 0
            m = pattern.search(piece) if i % 2 == 0 else None
            while m:
                new, end = replace(m, key) or ("", m.start() + 1)
                if new and new != piece[m.start() : end]:
                    cut += [piece[at : m.start()], new]
                    at = end
                    counts[kind] = counts.get(kind, 0) + 1
                m = pattern.search(piece, end)
            cut.append(piece[at:])
        pieces = cut
    return "".join(pieces), counts


def _compiled() -> dict:
    return {kind: (re.compile(pattern), replace) for kind, (pattern, replace) in KINDS.items()}


def session_key(spark: SparkSession) -> bytes:
    """The secret key set as ``spark.logtally.pseudonym.key``, or one made for this call only."""
    own = spark.conf.get(KEY_SETTING, None)
    return blake2b(own.encode(), digest_size=32).digest() if own else secrets.token_bytes(32)


def pseudonymised(text: Column, key: bytes) -> Column:
    """Struct of the new ``text`` and ``replaced``, a map from kind to the number of values."""

    @F.pandas_udf("text string, replaced map<string,int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        kinds = _compiled()
        rows = [pseudonymise_text(t, key, kinds) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in rows], "replaced": [c for _, c in rows]}, dtype=object)

    return replace(text)


def pseudonymise(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``documents`` with personal data in the text replaced; all rows and other columns stay.

    Null and empty texts stay as they are.  Look-alikes that fail validation,
    such as a card number with a wrong check digit, are left alone.  Rows that
    are repeated get the same new text.
    """
    return documents.withColumn(text_column, pseudonymised(F.col(text_column), key)["text"])
