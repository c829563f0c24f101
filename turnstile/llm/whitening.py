"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Every partition builds the eigendecomposition of its rows' scatter row by row, by centred rank-one
updates (see ``spectra``). The partitions' spectra are combined by further such updates, in groups of
bounded size. A last pass over all rows takes their covariance in the basis found and diagonalises
that small matrix (Rayleigh-Ritz), which removes the rounding of the updates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import extended
from turnstile.llm.spectra import Spectra
from turnstile.llm.vectors import dimensions, matrix
from turnstile.session import run_folder

COMPONENTS = 8
# Rows that are added at once, each to a spectrum of its own.
LANES = 8
# Results of tasks that meet in one task.
FAN_IN = 64


@dataclass
class Whitening:
    """``n`` rows with their exact ``sums``, and all components by falling variance.

    ``components`` has one unit eigenvector in each column. Directions in which the rows don't vary at
    all are left out, as nothing can give them a variance of one.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.variances.sum()

    def apply(self, rows: np.ndarray, count: int) -> np.ndarray:
        return (rows - self.mean) @ self.components[:, :count] / np.sqrt(self.variances[:count])


def _gathered(states: DataFrame, combine: Callable[[list[bytes]], bytes]) -> bytes | None:
    """All rows' ``state`` combined into one; ``FAN_IN`` of them at most meet in a task or the driver."""
    spark = states.sparkSession
    folder, turn = run_folder(spark, "whitening"), 0
    while True:
        path = f"{folder}/{turn}"
        states.write.parquet(path)
        states, turn = spark.read.parquet(path), turn + 1
        parts = states.agg(F.max("part")).first()[0]
        if parts is None:
            return None
        if parts < FAN_IN:
            return combine([bytes(r.state) for r in states.orderBy("part").collect()])

        def joined(key, table: pa.Table) -> pa.Table:
            found = combine(table.sort_by("part").column("state").to_pylist())
            return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "state": pa.array([found], pa.binary())})

        grouped = states.withColumn("group", F.floor(F.col("part") / FAN_IN)).groupBy("group")
        states = grouped.applyInArrow(joined, "part bigint, state binary")


def _per_partition(vectors: DataFrame, vector_col: str, work: Callable) -> DataFrame:
    """``part`` and ``state`` of each partition that has rows; ``work`` takes matrices and returns bytes."""
    size = dimensions(vectors, vector_col)

    def run(batches):
        found = work(matrix(b.column(0), size) for b in batches if b.num_rows)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([found], pa.binary())], ["part", "state"])

    return vectors.select(vector_col).mapInArrow(run, "part bigint, state binary")


def _total(vectors: DataFrame, vector_col: str, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of what ``products`` gives for a matrix of them."""

    def work(matrices):
        total = None
        for rows in matrices:
            total = products(rows) if total is None else total + products(rows)
        return None if total is None else total.tobytes()

    found = _gathered(_per_partition(vectors, vector_col, work), lambda states: sum(np.frombuffer(s, np.float64) for s in states).tobytes())
    return None if found is None else np.frombuffer(found, np.float64)


def fit(vectors: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Mean, components and variances of all rows; null if there are none.

    The vectors must be usable (see ``vectors.usable``). Sums of whole numbers are exact below 2**53.
    """
    size = dimensions(vectors, vector_col)
    if not size:
        return None

    def spectrum(matrices):
        lanes = None
        for rows in matrices:
            if lanes is None:
                lanes = Spectra.empty(min(LANES, max(1, len(rows) // (2 * size))), size)
            step = len(lanes.n)
            for at in range(0, len(rows), step):
                lanes.add_rows(rows[at : at + step])
        return None if lanes is None else lanes.combined().to_bytes()[0]

    found = _gathered(_per_partition(vectors, vector_col, spectrum), lambda states: Spectra.from_bytes(states, size).combined().to_bytes()[0])
    all_rows = Spectra.from_bytes([found], size)
    n, sums = int(all_rows.n[0]), all_rows.sums[0]
    basis, _ = np.linalg.qr(all_rows.vectors[0][:, ::-1])
    mean = sums / n

    def products(rows):
        seen = (rows - mean) @ basis
        return (seen.T @ seen).ravel()

    within = _total(vectors, vector_col, products).reshape(size, size) / n
    variances, turn = np.linalg.eigh((within + within.T) / 2)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > variances.max() * size * np.finfo(np.float64).eps * 8]
    return Whitening(n, sums, basis @ turn[:, order], variances[order])


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str = "embedding", count: int = COMPONENTS, out_col: str = "whitened") -> DataFrame:
    """``vectors`` with ``out_col``: the first ``count`` whitened components, or as many as there are."""
    if model is None:
        return vectors.withColumn(out_col, F.array().cast("array<double>"))
    sent = vectors.sparkSession.sparkContext.broadcast(model)
    size, place, count = len(model.sums), vectors.columns.index(vector_col), min(count, len(model.variances))
    schema = extended(vectors, f"`{out_col}` array<double>")

    def run(batches):
        for batch in batches:
            found = sent.value.apply(matrix(batch.column(place), size), count)
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], schema.names)

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float | None:
    """Largest absolute difference between the covariance of whitened rows and the identity matrix."""
    size = dimensions(whitened, whitened_col)
    if not size:
        return None

    def products(rows):
        return np.concatenate([[len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()])

    found = _total(whitened, whitened_col, products)
    n, mean = found[0], found[1 : size + 1] / found[0]
    return float(np.abs(found[size + 1 :].reshape(size, size) / n - np.outer(mean, mean) - np.eye(size)).max())
