"""Parsing of the dirty text that the spreadsheets and the dialer export.

Every function maps a Column to a Column and stays inside Spark's expression
engine (regular expressions and ``try_`` casts), so it runs in whole-stage
codegen and never raises on junk input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# A day-first date at the start of the text (after white space): day, separator,
# month, the same separator, four-digit year; anything may follow.
DAY_FIRST_PATTERN = r"^\s*([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})"

# The billing cut-off inside a description such as 'Al 05 del Mes'; the greedy
# prefix makes the last occurrence win.
CUTOFF_PATTERN = r"(?s)^.*Al ([0-9]{2}) del Mes"

# White space at either end of a text (spaces, tabs, line breaks).
OUTER_SPACE_PATTERN = r"^\s+|\s+$"

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str, low: int = _LONG_MIN, high: int = _LONG_MAX) -> Column:
    """Whole number written as plain numeric text, as a bigint; anything else is NULL.

    Outer white space is ignored; ``'0012'``, ``'12.0'`` and ``'1.2e1'`` all give 12,
    while ``'12.5'``, ``'CC12'``, ``''`` and NULL give NULL.
    """
    t = F.regexp_replace(_col(text), OUTER_SPACE_PATTERN, "")
    value = t.try_cast("decimal(38,18)")
    ok = (t.rlike(NUMBER_PATTERN) & (value == F.floor(value))
          & (value >= F.lit(low)) & (value <= F.lit(high)))
    return F.when(ok, value.cast("bigint"))


def member_id(text: Column | str) -> Column:
    """Numeric member id from raw id text, so that ``'007'``, ``' 7 '`` and ``'7.0'`` meet."""
    return whole_number(text)


def parse_day(text: Column | str) -> Column:
    """Calendar date of day-first text (``5/7/2025``, ``05-07-2025 10:30``); else NULL.

    Impossible dates such as ``31/02/2025`` are NULL, as are ISO dates and
    spreadsheet serial numbers.
    """
    t = _col(text)
    day = F.regexp_extract(t, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(t, DAY_FIRST_PATTERN, 3)
    year = F.regexp_extract(t, DAY_FIRST_PATTERN, 4)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def cutoff_day(text: Column | str) -> Column:
    """Billing cut-off day of a description: the two digits of the last ``Al dd del Mes``.

    A text without that phrase that is itself a whole number passes through; any
    other text (``Al 5 del Mes``, ``AL 10 DEL MES``, ``Sin corte``) is NULL.
    """
    t = _col(text)
    captured = F.regexp_extract(t, CUTOFF_PATTERN, 1)
    return F.when(t.rlike(CUTOFF_PATTERN), captured.cast("int")).otherwise(
        whole_number(t, -(2**31), 2**31 - 1).cast("int"))


def ends_with_ci(text: Column | str, suffix: str) -> Column:
    """True when the text ends with the suffix in any letter case."""
    return F.lower(_col(text)).endswith(suffix.lower())


def descending_text_key(text: Column | str) -> Column:
    """A string whose ascending order is the descending code-point order of ``text``.

    Used where several sort directions must be folded into one ``min`` over a
    struct, which lets Spark pick a best row with a partial (map-side) aggregate
    instead of a window that would put a heavy key in one task. Bytes of the UTF-8
    encoding are complemented nibble by nibble and a terminator larger than any
    nibble is appended, so a longer text sorts before its own prefix.
    """
    hexed = F.hex(F.encode(_col(text), "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
