"""Mixing the sources of a corpus to target weights by repeating documents at random.

Each document is repeated as often as a Poisson variable says whose mean is its source's target rate:
the share that the source should have over the share that it has. The variable is the inverse of the
Poisson distribution at a number hashed from the document's id and text, so a rerun or a recomputed
task draws the same copies, and no task needs to know of any other document. The text tells documents
without an id apart, and rows that are equal in both are told apart by their place in the table.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import extended
from turnstile.operators.joins import bounded_broadcast


def poisson_steps(mean: float) -> list[float]:
    """Probability of at most k, for k from 0 until it is 1 up to rounding."""
    steps, total, k = [], 0.0, 0
    while mean > 0:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
        if k > mean and 1 - total < 1e-15 or k > mean + 40 * math.sqrt(mean) + 40:
            return steps
        k += 1
    return [1.0]


def tempered_weights(docs: DataFrame, power: float, source_col: str = "source") -> DataFrame:
    """``source_col`` and ``weight``: the number of rows to a power. Under 1 it lifts small sources."""
    return docs.groupBy(source_col).agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source", size: float = 1.0) -> DataFrame:
    """``source_col``, ``rate`` and the distribution's ``steps`` of each source.

    The mixed corpus has ``size`` times the rows of ``docs`` on average, shared out by weight over the
    sources that occur. A source without a weight, or with one that isn't above 0, has rate 0.
    """
    rows = docs.groupBy(source_col).agg(F.count(F.lit(1)).alias("_rows"))
    given = weights.select(F.col(source_col).alias("_source"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("_weight"))
    known = rows.join(given, F.col(source_col).eqNullSafe(F.col("_source")), "left").fillna(0.0, ["_weight"])
    total = known.agg(F.sum("_rows").alias("rows"), F.sum("_weight").alias("weight")).first()
    rate = F.lit(size * (total.rows or 0) / (total.weight or 1.0)) * F.col("_weight") / F.col("_rows")

    def steps(batches):
        for batch in batches:
            found = [poisson_steps(x) for x in batch.column("rate").to_pylist()]
            yield batch.append_column("steps", pa.array(found, pa.list_(pa.float64())))

    rated = known.select(source_col, rate.alias("rate"))
    return rated.mapInArrow(steps, extended(rated, "steps array<double>"))


def mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: float = 1.0, seed: int = 0, text_col: str = "text") -> DataFrame:
    """``docs`` repeated to the target ``weights`` and shuffled as a whole, with ``copy`` (from 1).

    ``weights`` has one row for each source: ``source_col`` and ``weight``; a null source is a source
    too. A table without ``text_col`` is drawn by id alone. The order of the result's partitions and rows
    is random but reproducible; for rows that are equal in id and text, that holds while the table is
    read in the same parts. An existing column ``copy`` is replaced.
    """
    columns = [c for c in docs.columns if c != "copy"]
    known_by = [F.col(c) for c in (id_col, text_col) if c == id_col or c in columns]
    # The row is kept whole, so that its columns can't clash with those made here.
    rows = docs.select(F.struct(*columns).alias("row"), F.col(source_col).alias("source"), F.xxhash64(*known_by).alias("key"), F.monotonically_increasing_id().alias("place"))
    repeated = docs.groupBy(F.xxhash64(*known_by).alias("key")).count().where("count > 1").select("key", F.lit(True).alias("repeated"))
    rows = rows.join(bounded_broadcast(repeated), "key", "left")
    rows = rows.withColumn("key", F.when(F.col("repeated"), F.xxhash64("key", "place")).otherwise(F.col("key")))
    rates = repetition_rates(docs, weights, source_col, size).select(F.col(source_col).alias("rated"), "steps")
    drawn = rows.join(bounded_broadcast(rates), F.col("source").eqNullSafe(F.col("rated")))
    number = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = drawn.withColumn("number", number).withColumn("copies", F.size(F.filter("steps", lambda p: p <= F.col("number"))))
    copies = drawn.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    # Dealt out and sorted by two independent hashes: a random order without a global sort.
    return (
        copies.select("row", "copy", F.xxhash64("key", "copy", F.lit(seed + 1)).alias("task"), F.xxhash64("key", "copy", F.lit(seed + 2)).alias("order"))
        .repartition("task")
        .sortWithinPartitions("order")
        .select("row.*", "copy")
    )
