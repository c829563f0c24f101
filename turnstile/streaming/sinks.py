"""Idempotent micro-batch sinks.

A micro-batch that is replayed after a failure has the same batch id, so each batch writes into
its own ``batch_id=<n>`` folder with overwrite: a replay replaces its earlier, possibly partial,
output instead of adding to it. Together with the query's checkpoint this gives exactly-once
results without a transactional table format.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batches (or those before ``before``); an empty frame if there are none."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source needs a pattern or a folder."""
    return f"{path[:-1]}[{path[-1]}]"
