"""Surrogate keys and first-row selection that scale with the data.

A global ``row_number()`` over an unpartitioned window moves every row into one task. Dense ids
are instead assigned per order-preserving bucket: rows are counted per bucket, a running total
over the (small) bucket table gives each bucket its first id, and ``row_number()`` within the
bucket adds the rest. Buckets are cut from the ordering itself, so a bucket never holds more rows
than its width, whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket when ids are numbered in order of a line number.
DEFAULT_BUCKET_WIDTH = 1 << 20


def line_bucket(line_col: str, width: int = DEFAULT_BUCKET_WIDTH, *prefix: str) -> Column:
    """An order-preserving bucket for the ordering ``(*prefix, line_col)``."""
    cut = F.floor(F.col(line_col) / F.lit(width))
    if prefix:
        return F.struct(*[F.col(p) for p in prefix], cut.alias("_cut"))
    return cut


def dense_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    bucket: Column,
    offset: int | Column = 0,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``offset + 1 .. offset + n`` in ascending ``order_cols``.

    ``order_cols`` must be unique across the rows. ``bucket`` must not decrease along that order
    (see :func:`line_bucket`). The result does not depend on how the input is partitioned.
    """
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket: the only unpartitioned window, over a table far smaller than the data.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        tagged.join(starts, "_bucket")
        .withColumn(
            id_col,
            (F.col("_start") + F.row_number().over(within) + offset_col).cast("bigint"),
        )
        .drop("_bucket", "_start")
    )


def first_appearance(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per distinct ``keys`` with the smallest ``order_cols`` among its rows.

    A plain aggregation (``min`` of a struct), so map-side partial aggregation shrinks a hot key
    to one row per input partition before the shuffle.
    """
    aggs = [F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order_cols], *(extra or {}).keys()
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """For each ``keys`` value keep the whole row with the smallest ``order_col``.

    Expressed as ``min(struct(order_col, other columns))`` per key, which aggregates partially on
    the map side instead of sorting every row of a window partition.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(
        *keys, F.col(f"_row.{order_col}").alias(order_col), *[F.col(f"_row.{c}").alias(c) for c in others]
    ).select(*df.columns)
