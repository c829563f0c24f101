"""Ratios, percentages, rounding and labels used by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating-point ``num / den``, even for integers; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den))


def percent(num: str | Column, den: str | Column, *, scale_first: bool = False) -> Column:
    """``num / den * 100``; with ``scale_first`` it is ``100 * num / den``. NULL when ``den`` is 0."""
    if scale_first:
        return F.try_divide((F.lit(100) * _col(num)).cast("double"), _col(den))
    return ratio(num, den) * 100


def round_half_away(c: str | Column, scale: int = 2, guard: int = 8) -> Column:
    """Round to ``scale`` places, halves away from zero.

    The value is first rounded to ``guard`` places. A mean of sums of cents that is exactly a
    half cent may come out of floating-point addition a few ulps either side of the half,
    depending on the order of summation; the guard step puts it back on the half, so the result
    does not depend on partitioning. ``F.round`` uses HALF_UP on the decimal value, which rounds
    halves away from zero; ``bround`` would round them to even.
    """
    return F.round(F.round(_col(c), guard), scale)


def threshold_bucket(
    c: str | Column, threshold: float, below: str, at_or_above: str
) -> Column:
    """``below`` when the value is under ``threshold``, else ``at_or_above`` (NULL included)."""
    return F.when(_col(c) < F.lit(threshold), F.lit(below)).otherwise(F.lit(at_or_above))


def membership_flag(c: str | Column, values: Iterable) -> Column:
    """Integer 1 when the value is one of ``values``, else 0."""
    return F.coalesce(_col(c).isin(list(values)).cast("int"), F.lit(0))
