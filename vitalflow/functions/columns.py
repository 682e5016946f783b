"""Text and number rules shared by the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalflow.constants import CATEGORY_PREFIX, QUANTITY_PREFIX

# White space removed by the strip rule: the characters for which Python's
# str.isspace() is true (tab, line feed, vertical tab, form feed, carriage return,
# the four separator controls, space, next line, no-break space, ogham space mark,
# the en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An ASCII decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. NaN, Infinity, "1,5" and non-ASCII digits fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and \\r included.
    A character-set trim, so no regular expression runs per value."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for null or all-white-space text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def number_or_null(c: Column | str) -> Column:
    """The text as a double when it is an ASCII decimal number once stripped, else null.
    A number too large for a double (``1e400``) is null, not infinity."""
    s = strip_ws(c)
    value = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_number(c: Column | str, missing: float = 0.0) -> Column:
    """Number rule of the ingest: null text gives ``missing``; other text must be a
    decimal number (see NUMBER_PATTERN), otherwise the result is null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(missing)).otherwise(number_or_null(c))


def short_type_name(c: Column | str) -> Column:
    """Record type without a leading quantity or category identifier prefix."""
    return F.regexp_replace(_col(c), f"^({QUANTITY_PREFIX}|{CATEGORY_PREFIX})", "")
