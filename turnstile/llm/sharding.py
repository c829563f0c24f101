"""A reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered in order of their id, and a keyed permutation of the numbers 0 to n - 1 gives each
row its place: the remainder by the number of shards is its shard, the quotient its slot there. The
permutation is a Feistel network over pairs (high, low), whose product of sizes is barely above n;
the few numbers beyond n are walked on until they land inside ("cycle walking"). Anyone who knows n,
the seed and a row's number can compute its place without the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.session import run_folder

ROUNDS = 4


def row_numbers(rows: DataFrame, order: list[str], out_col: str = "row_number") -> DataFrame:
    """``rows`` with their place from 0 in ascending ``order``, nulls first.

    Rows are sorted in ranges, never in one task. The sorted rows are written to the session's shared
    folder and read back, so that a lost executor can't number them anew in another way. Pass narrow
    rows only.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "row-numbers")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")).write.parquet(path)
    placed = spark.read.parquet(path)
    # One row for each sorted range, so both the window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn(out_col, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start", "_n")


def _sides(n: int) -> tuple[int, int]:
    """Sizes of the high and the low half, whose product is at least ``n`` and at most some roots above."""
    high = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return high, max(1, -(-n // high))


def _feistel(number: Column, n: int, seed: int) -> Column:
    """The image of ``number`` under the network, from 0 to the product of its sides less 1."""
    high, low = _sides(n)

    def turn(state: Column, k: Column) -> Column:
        a = F.pmod(state["high"] + F.pmod(F.xxhash64(state["low"], k, F.lit(2 * seed)), F.lit(high)), F.lit(high))
        b = F.pmod(state["low"] + F.pmod(F.xxhash64(a, k, F.lit(2 * seed + 1)), F.lit(low)), F.lit(low))
        return F.struct(a.cast("bigint").alias("high"), b.cast("bigint").alias("low"))

    start = F.struct(F.floor(number / F.lit(low)).cast("bigint").alias("high"), (number % low).cast("bigint").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["high"] * low + s["low"])


def longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """How often a number must be permuted at most until it lands below ``n``.

    Only the numbers from ``n`` to the end of the network can prolong a walk. There are about as many
    as the root of ``n``, and they are followed until none is left outside.
    """
    high, low = _sides(n)
    outside, steps = spark.range(n, high * low), 1
    while not outside.isEmpty():
        outside = outside.select(_feistel(F.col("id"), n, seed).alias("id")).where(F.col("id") >= n)
        steps += 1
    return steps


def permuted(number: Column, n: int, seed: int, steps: int) -> Column:
    """The image of ``number`` under a permutation of 0 to ``n - 1`` that ``seed`` chooses.

    ``steps`` is what :func:`longest_walk` gives for ``n`` and ``seed``.
    """

    def walk(x: Column, _: Column) -> Column:
        return F.when(x >= n, _feistel(x, n, seed)).otherwise(x)

    first = _feistel(number, n, seed)
    return F.aggregate(F.sequence(F.lit(2), F.lit(steps)), first, walk) if steps > 1 else first


def shard_rows(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    Shards differ by one row at most. The result depends on the rows, their order and the seed, not on
    how they are partitioned; rows that are equal in ``order`` may change places. Nulls in ``order``
    come first. An empty table stays empty; existing columns ``shard`` and ``slot`` are replaced.
    """
    numbered = row_numbers(rows.drop("shard", "slot"), order, "_number")
    n = numbered.count()
    place = permuted(F.col("_number"), n, seed, longest_walk(rows.sparkSession, n, seed)) if n else F.col("_number")
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("bigint"))
        .drop("_number", "_place")
    )
