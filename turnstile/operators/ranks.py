"""Exact order statistics of columns that are too long to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits by which each pass over the data narrows a value down.
DIGIT = 12


def smallest_at(values: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """The values at ``ranks`` (from 1) in ascending order of a column of whole numbers without nulls.

    Values are counted by their leading bits first; only those that share the bits of a wanted value are
    then told apart by the next ones. A pass returns at most 4,096 counts for each rank, whatever the
    number of rows, and no task sorts more than its own share.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or any(not r > 0 for r in ranks):
        raise ValueError("ranks count from 1 and need at least one value")
    offset = F.col(column).cast("bigint") - low
    shift = -(-(high - low).bit_length() // DIGIT) * DIGIT
    # What is known of each wanted value: its leading bits, and its rank among those that share them.
    known = [(0, rank) for rank in ranks]
    while shift:
        heads = sorted({head for head, _ in known})
        shift -= DIGIT
        narrowed = values.where(F.shiftright(offset, shift + DIGIT).isin(heads))
        counts = sorted((r.head, r["count"]) for r in narrowed.groupBy(F.shiftright(offset, shift).alias("head")).count().collect())
        found = []
        for head, rank in known:
            for longer, count in counts:
                if longer >> DIGIT == head:
                    if rank <= count:
                        found.append((longer, rank))
                        break
                    rank -= count
            else:
                raise ValueError("a rank is larger than the number of values")
        known = found
    return [low + head for head, _ in known]
