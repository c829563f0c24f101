"""Lenient number parsing: plain decimal text becomes a number, anything else becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.text import WHITESPACE_CHARS, trim_blanks

# A plain decimal number: optional sign, digits with an optional point (or a leading point), and an
# optional exponent. It rejects what a bare cast would accept but the feeds never mean as numbers:
# currency signs, type suffixes such as ``12F``, ``NaN`` and ``inf``.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unpadded integers and amounts that a BIGINT or a DOUBLE always holds; they are cast directly.
SHORT_INTEGER = r"^[0-9]{1,18}\z"
SHORT_DECIMAL = r"^[0-9]{1,15}(?:\.[0-9]{1,15})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_blanks(_col(c)).rlike(PLAIN_NUMBER)


def coerce_double(c: str | Column) -> Column:
    """Trimmed plain decimal text as DOUBLE; junk, NULL, NaN and infinities become NULL."""
    c = _col(c)
    t = F.trim(c, F.lit(WHITESPACE_CHARS))
    value = t.try_cast("double")
    finite = t.rlike(PLAIN_NUMBER) & (F.abs(value) < float("inf"))
    return F.when(c.rlike(SHORT_DECIMAL), c.try_cast("double")).when(finite, value)


def coerce_long(c: str | Column) -> Column:
    """Trimmed plain decimal text with an integral value as BIGINT (``2.0`` is 2, ``2.5`` is NULL).

    Both the double value and an exact decimal reading must be integral: the decimal keeps every
    digit of a large number, the double sees digits far behind the point. Values outside the BIGINT
    range are NULL.

    Each use of an expression adds to the method that Spark generates for a whole row, and the JVM
    leaves methods of over 8,000 bytes uncompiled. So the rare forms are told with few uses.
    """
    c = _col(c)
    t = F.trim(c, F.lit(WHITESPACE_CHARS))
    exact = t.try_cast("decimal(38,9)")
    integral = t.rlike(PLAIN_NUMBER) & (t.try_cast("double") % 1 == 0) & (exact % 1 == 0)
    return F.when(c.rlike(SHORT_INTEGER), c.try_cast("bigint")).when(integral, exact.try_cast("bigint"))
