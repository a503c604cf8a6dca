"""Column expressions that turn exported text fields into typed values.

All of them are built-in Spark expressions (regular expressions, casts and
date constructors), so they run inside whole-stage code generation with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in the export, besides null and the empty text.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Characters that count as white space at the edges of a text field: the ASCII
# controls, space, and the Unicode space separators (no-break space, the
# typographic spaces, line and paragraph separators, ideographic space).
_WS = r"[\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
EDGE_WHITESPACE = f"^{_WS}+|{_WS}+$"
# The same characters as a list, for a cheap test of a value's first and last character.
WHITESPACE_CHARS = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x20)]
    + [" ", "\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)

# Plain decimal or exponent notation; no thousands separators, no words. These patterns end in
# \z, as $ would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]{1,19}\z"

# Accepted timestamp layouts: month-first with optional zero padding, ISO with
# seconds, and ISO date only (midnight).
US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}):([0-5][0-9])\z"
ISO_DATETIME = r"^((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"
ISO_DATE = r"^((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def is_missing(c: Column) -> Column:
    """True when the raw field is null, empty, or one of the missing tokens."""
    return c.isNull() | (c == "") | c.isin(MISSING_TOKENS)


def present(c: Column) -> Column:
    """The raw field, or null when it is missing."""
    return F.when(~is_missing(c), c)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces).

    Most values have none, so the regular expression only runs on values whose
    first or last character is white space.
    """
    padded = F.substring(c, 1, 1).isin(WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(WHITESPACE_CHARS)
    return F.when(padded, F.regexp_replace(c, EDGE_WHITESPACE, "")).otherwise(c)


def clean_dimension(c: Column) -> Column:
    """A stripped category-like value; a missing one becomes the text ``nan``.

    A field of only white space is not missing: it strips to the empty text.
    """
    return F.when(is_missing(c), F.lit("nan")).otherwise(strip_unicode(c))


def _plain(c: Column, last: str) -> Column:
    """Begins like a number, ends with a digit or ``last``, and has no ``x``.

    Where a cast reads such a text, it is a number in plain notation: what casts accept beyond
    that (spaces, ``Infinity``, ``1d``, hexadecimal) fails one of these cheap tests. The regular
    expressions, several times as slow, then only run on the rest.
    """
    begins, ends = F.substring(c, 1, 1), F.substring(c, -1, 1)
    return begins.between("+", "9") & ends.between(last, "9") & ~F.contains(F.lower(c), F.lit("x"))


def parse_double(c: Column) -> Column:
    """A number in decimal or exponent notation, else null."""
    return F.when(_plain(c, "."), c.try_cast("double")).when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_whole(c: Column, target: str = "int") -> Column:
    """A whole number (``3.0`` counts as 3) as ``int`` or ``bigint``, else null."""
    digits = _plain(c, "0") & ~F.contains(c, F.lit(".")) & (F.length(c) <= 19)
    exact = F.when(digits | c.rlike(INTEGER_PATTERN), c.try_cast(target))
    d = parse_double(c)
    limit = 2.0**31 if target == "int" else 2.0**53
    via_double = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(limit)), d.cast(target))
    return F.coalesce(exact, via_double)


def _part(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).try_cast("int")


def date_parts(c: Column) -> Column:
    """The numbers of a date field, split at its separators (input to :func:`parse_timestamp`)."""
    return F.split(c, "[-/ :]")


def parse_timestamp(c: Column, parts: Column | None = None) -> Column:
    """Parse the export's date layouts to ``timestamp_ntz``; anything else is null.

    Impossible dates (February 30, month 32, second 60, year 0) are null too. The layout
    is told by one character test and checked with one regular expression.
    Pass ``parts`` (:func:`date_parts` of the field, computed in an earlier
    projection) so the split runs once per value. No time zone is involved, so
    the result does not depend on the session setting.
    """
    parts = date_parts(c) if parts is None else parts
    p = [_part(parts, i) for i in range(1, 7)]
    zero = F.lit(0)
    us = F.try_make_timestamp_ntz(p[2], p[0], p[1], p[3], p[4], zero)
    iso = F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], p[5])
    day = F.try_make_timestamp_ntz(p[0], p[1], p[2], zero, zero, zero)
    return (
        F.when(F.contains(c, F.lit("/")), F.when(c.rlike(US_DATETIME), us))
        .when(F.length(c) == 19, F.when(c.rlike(ISO_DATETIME), iso))
        .when(F.length(c) == 10, F.when(c.rlike(ISO_DATE), day))
    )
