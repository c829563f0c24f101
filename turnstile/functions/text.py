"""Text normalization: Unicode-aware trimming, case folding and the missing-text sentinel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space. A bare ``F.trim`` only removes ASCII spaces, so tabs and no-break spaces
# would survive it.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that the source feeds use for a missing business value once it has been stringified.
MISSING_TEXT = "nan"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Remove all Unicode white space from both ends; inner spacing is kept, NULL stays NULL.

    Looking for 25 characters at both ends is slow, so text that begins and ends with a visible ASCII
    character, as nearly all does, is passed on as it is.
    """
    c = _col(c)
    unpadded = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(unpadded, c).otherwise(F.trim(c, F.lit(WHITESPACE_CHARS)))


def normalize_text(
    c: str | Column,
    *,
    trim: bool = True,
    lower: bool = True,
    missing: str | None = MISSING_TEXT,
) -> Column:
    """Trim and/or lower-case a text column, replacing NULL with ``missing`` (if given)."""
    out = _col(c)
    if trim:
        out = trim_blanks(out)
    if lower:
        out = F.lower(out)
    if missing is not None:
        out = F.coalesce(out, F.lit(missing))
    return out
