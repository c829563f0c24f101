"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import run_folder


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes but the roots.

    ``edges`` has columns ``a`` and ``b`` of one type. In turn, each node's larger neighbours and then
    its smaller ones are linked to the smallest, until every component is a star. That takes about as
    many turns as the logarithm of the longest path. Each turn is written to the shared folder, so a
    lost executor repeats one turn at most.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    state, turn = None, 0
    while True:
        both = ordered.unionByName(ordered.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("_least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("_least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("_least").alias("root")).where("node != root")
        path = f"{folder}/{turn}"
        small.distinct().write.parquet(path)
        ordered, turn = spark.read.parquet(path), turn + 1
        # Two sums over all links tell whether the turn changed any.
        now = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
        if now == state or not now[0]:
            return ordered
        state = now
