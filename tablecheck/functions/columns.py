"""Scalar column functions.

Each function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text exports use for a value that was not provided.
SENTINEL = "DNP"

# White space as the text checks understand it (ASCII, as in most exports).
_WS = r"[\t\n\x0B\f\r ]"

# Year-month-day shape of a date text: any Unicode decimal digit counts, only
# the shape is tested, a single final newline is allowed.
ISO_DATE_PATTERN = r"^\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?\z"

# A plain decimal number after trimming: sign, digits, optional fraction and
# exponent.  Words such as NaN or Infinity are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A readable timestamp text: '-'-separated year-month-day, optionally followed
# by a time of day.  '/' forms and non-ASCII digits are not readable.
TIMESTAMP_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$")

# Dates people write: year-month-day with '-' or '/', or day/month/year.
_YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Every Unicode decimal digit outside ASCII, and the ASCII digit of its value.
_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
_VALUES = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Any value as text; the sentinel and format tests compare text."""
    return _col(c).cast("string")


def is_sentinel(c: Column | str, sentinel: str = SENTINEL) -> Column:
    """True when the text is exactly the sentinel (case and spaces matter); null stays null."""
    return as_text(c) == F.lit(sentinel)


def trim_ws(c: Column | str) -> Column:
    """The text without leading or trailing white space."""
    return F.regexp_replace(as_text(c), f"^{_WS}+|{_WS}+$", "")


def is_near_sentinel(c: Column | str, sentinel: str = SENTINEL) -> Column:
    """Text equal to the sentinel after trimming and ignoring case, but not exactly it."""
    t = as_text(c)
    # The substring test is cheap and false for almost every text, so the
    # trimming regex only runs on the few candidates.
    return (F.lower(t).contains(F.lit(sentinel.lower()))
            & (F.lower(trim_ws(t)) == F.lit(sentinel.lower())) & (t != F.lit(sentinel)))


def is_blank(c: Column | str) -> Column:
    """Text that is empty or only white space."""
    return F.regexp_like(as_text(c), F.lit(f"^{_WS}*$"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, as pandas treats it; use on floating columns only."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def row_total(cols: list[Column | str]) -> Column:
    """Sum of the columns, added left to right; one null makes the total null."""
    return reduce(add, [_col(c) for c in cols])


def decimal_text(c: Column | str) -> Column:
    """A text cell read as a decimal number after trimming white space; null if unreadable."""
    t = trim_ws(c)
    return F.when(F.regexp_like(t, F.lit(DECIMAL_PATTERN)), t.try_cast("double"))


def timestamp_text(c: Column | str) -> Column:
    """A text read as a timestamp (see TIMESTAMP_TEXT_PATTERN); impossible dates give null."""
    t = trim_ws(c)
    return F.when(F.regexp_like(t, F.lit(TIMESTAMP_TEXT_PATTERN)), t.try_cast("timestamp_ntz"))


def date_text(c: Column | str) -> Column:
    """A date read from text: year-month-day, separated by '-' or '/', or
    day/month/year, with a four-digit year and any Unicode decimal digits.  A
    trailing midnight (' 00:00:00') is ignored; impossible dates and all other
    texts give null."""
    t = F.regexp_replace(F.translate(as_text(c), "".join(_DIGITS), _VALUES), r" 00:00:00\z", "")
    parts = (F.when(F.regexp_like(t, F.lit(_YEAR_FIRST)), F.regexp_replace(t, _YEAR_FIRST, "$1-$3-$4"))
             .when(F.regexp_like(t, F.lit(_DAY_FIRST)), F.regexp_replace(t, _DAY_FIRST, "$3-$2-$1")))
    return parts.try_cast("date")


def iso_date_shape(c: Column | str) -> Column:
    """True when the text has the year-month-day shape; null stays null."""
    return F.regexp_like(as_text(c), F.lit(ISO_DATE_PATTERN))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_days(micros: Column | str) -> Column:
    """Whole days rounded down, exactly: minus one hour is -1 day."""
    m = _col(micros)
    d = F.lit(MICROS_PER_DAY)
    return ((m - F.pmod(m, d)) / d).cast("bigint")


def term_days(code: Column | str, width: int = 2) -> Column:
    """Days of a payment-term code: its last ``width`` characters as an integer.

    A missing code means 0 days; a suffix that is not all digits gives null.
    """
    c = as_text(code)
    tail = F.right(c, F.lit(width))
    return (F.when(c.isNull(), F.lit(0))
            .when(F.regexp_like(tail, F.lit("^[0-9]+$")), tail.cast("int")))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, rounded down (minus one hour is -1)."""
    return floor_days(micros_between(start, end))
