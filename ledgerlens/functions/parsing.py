"""Parsing the raw text fields of the landing feed.

Feed lines carry every field as text written by several upstream systems:
amounts with a '.' or ',' decimal mark and spaces as thousands grouping,
dates as ISO or day-first, client ids sometimes prefixed, flags in several
spellings. Everything here is a built-in column expression (regular
expressions and ``try_*`` casts), so parsing runs vectorised inside the scan
stage with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import AMOUNT, RATE

# Accepted written forms, after trimming outer white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# Digits with optional space-separated thousands groups, then an optional
# decimal part of one or two digits after '.' or ','.
AMOUNT_PATTERN = r"^[+-]?([0-9]+|[0-9]{1,3}( [0-9]{3})+)([.,][0-9]{1,2})?$"
RATE_PATTERN = r"^[+-]?([0-9]+|[0-9]{1,3}( [0-9]{3})+)([.,][0-9]{1,6})?$"

# Spellings of the anomaly flag, compared case-insensitively.
TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def trimmed(c: str | Column) -> Column:
    """The text without outer white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def _text(c: str | Column, trim: bool) -> Column:
    if trim:
        return trimmed(c)
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column, trim: bool = True) -> Column:
    """A base-10 integer that fits in 64 bits."""
    return parse_integer(c, trim).isNotNull()


def parse_integer(c: str | Column, trim: bool = True) -> Column:
    """A base-10 integer that fits in 64 bits, else NULL. ``trim=False``
    when the text is already trimmed."""
    t = _text(c, trim)
    return F.when(_matches(t, INTEGER_PATTERN), t.try_cast("bigint"))


def parse_date(c: str | Column, trim: bool = True) -> Column:
    """A real calendar date written YYYY-MM-DD or DD/MM/YYYY, else NULL."""
    t = _text(c, trim)
    return (
        F.when(_matches(t, ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(_matches(t, DAY_FIRST_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
    )


def _decimal_text(t: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(t, " ", ""), ",", ".")


def is_amount_text(c: str | Column, trim: bool = True) -> Column:
    """A number with at most two decimals, '.' or ',' as decimal mark and
    spaces allowed as thousands grouping, that fits the amount type."""
    return parse_amount(c, trim).isNotNull()


def parse_amount(c: str | Column, trim: bool = True) -> Column:
    """An amount as written by :func:`is_amount_text`, else NULL."""
    t = _text(c, trim)
    return F.when(_matches(t, AMOUNT_PATTERN), _decimal_text(t).try_cast(AMOUNT))


def parse_rate(c: str | Column, trim: bool = True) -> Column:
    """An exchange rate with up to six decimals, else NULL."""
    t = _text(c, trim)
    return F.when(_matches(t, RATE_PATTERN), _decimal_text(t).try_cast(RATE))


def parse_flag(c: str | Column, trim: bool = True) -> Column:
    """true for 'true' or '1', false for 'false' or '0' (case ignored), else NULL."""
    t = F.lower(_text(c, trim))
    return F.when(t.isin(list(TRUE_WORDS)), F.lit(True)).when(t.isin(list(FALSE_WORDS)), F.lit(False))


def raw_text(c: str | Column) -> Column:
    """Text kept exactly as delivered, except that empty text is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(""), col)
