"""Helpers for tables of vectors: which rows can be used, and their vectors as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector isn't null and has no null or non-finite component.

    A table holds vectors of one length; rows of another length than most are left out, too.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    common = kept.groupBy(F.size(vector_col).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    return kept.where(F.size(vector_col) == (common.n if common else 0))


def dimensions(vectors: DataFrame, vector_col: str) -> int:
    """Length of the vectors of a table in which all have the same; 0 if it is empty."""
    first = vectors.select(F.size(vector_col)).first()
    return first[0] if first else 0


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of vectors without nulls as rows of doubles."""
    return column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
