"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year with optional leading zeros, the form the ticket exports and the
# capacity sheet use.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Year, month and day as the weather feed writes them.
ISO_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text; ISO text, two-digit years, impossible days and NULL become NULL.

    Text of the right shape is rearranged to ``yyyy-M-d`` and cast, which validates the calendar
    day (``2/30/2025`` is NULL) without a pattern-driven formatter per row.
    """
    c = _col(c)
    parts = F.split(c, "/")
    iso = F.concat_ws("-", parts.getItem(2), parts.getItem(0), parts.getItem(1))
    return F.when(c.rlike(MDY_TEXT), iso.try_cast("date"))


def strict_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else, a bare year or month too, raises. NULL stays NULL."""
    c = _col(c)
    malformed = F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), c)).cast("date")
    return F.when(c.rlike(ISO_TEXT), F.to_date(c)).when(c.isNotNull(), malformed)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of the week: Monday is 1, Sunday is 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_name(d: str | Column) -> Column:
    """Full lower-case English month name, e.g. ``january``."""
    return F.lower(F.date_format(_col(d), "MMMM"))


def weekday_name(d: str | Column) -> Column:
    """Full lower-case English weekday name, e.g. ``saturday``."""
    return F.lower(F.date_format(_col(d), "EEEE"))


def season_label(d: str | Column, first_month: int = 7) -> Column:
    """Season of a game: July of year y through June of y+1 is ``y-yy`` (2025-01-10 is ``2024-25``)."""
    d = _col(d)
    start = F.when(F.month(d) >= first_month, F.year(d)).otherwise(F.year(d) - 1)
    end = F.lpad(F.pmod(start + 1, F.lit(100)).cast("string"), 2, "0")
    return F.concat(start.cast("string"), F.lit("-"), end)
