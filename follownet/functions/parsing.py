"""Strict parsing of ids and numbers from raw text lines.

Upstream files are hand-made text: fields may be padded with spaces, tabs or
a Windows carriage return, and numbers may carry leading zeros or a sign.
Anything else - a byte-order mark, letters, an empty field, a value beyond
64 bits - must not parse.  These helpers keep that decision inside Spark's
own expressions (no Python per row) and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A token is a maximal run of characters other than comma, space, tab and CR.
TOKEN_PATTERN = r"[^, \t\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(_col(c), r"^[ \t\r]+|[ \t\r]+$", "")


def strict_long(c: Column | str) -> Column:
    """Parse a trimmed optional sign plus ASCII digits to a long; else null.

    Leading zeros are accepted (``007`` is 7); values outside the 64-bit
    range give null rather than an error.
    """
    text = strip_blanks(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def is_decimal_token(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def line_tokens(c: Column | str) -> Column:
    """Array of the tokens of a line split on commas and white space."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
