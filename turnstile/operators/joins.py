"""Lookup joins whose cost stays bounded under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast on the strength of a row count alone.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked, so the join
    falls back to a shuffle join (which adaptive execution may still turn into a broadcast when the
    runtime size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(counts: DataFrame, key: str, count_col: str, max_hot: int = 64) -> DataFrame:
    """Keys holding at least ``1 / max_hot`` of all rows, as a one-column DataFrame.

    ``counts`` has one row per key with its row count. No more than ``max_hot`` keys can pass the
    share test, so the result is safe to broadcast whatever the data size.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) * F.lit(max_hot) >= total).select(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: DataFrame,
    salt_from: Sequence[str],
    buckets: int,
    how: str = "left",
) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key over ``buckets`` tasks.

    Rows of ``left`` with a hot key get a salt from a hash of ``salt_from`` (deterministic, so a
    recomputed task produces the same rows); other rows get salt 0. ``right`` repeats its hot keys
    once per salt value, which adds at most ``len(hot) * buckets`` rows. ``right`` must be unique on
    ``key``. Cold keys join exactly as in a plain shuffle join.
    """
    flag = hot.select(key, F.lit(True).alias("_hot"))
    salt = F.when(
        F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets))
    ).otherwise(F.lit(0))
    salted_left = (
        left.join(F.broadcast(flag), key, "left").withColumn("_salt", salt).drop("_hot")
    )
    fan = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_right = (
        right.join(F.broadcast(flag), key, "left")
        .withColumn("_salt", F.explode(fan.cast("array<bigint>")))
        .drop("_hot")
    )
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
