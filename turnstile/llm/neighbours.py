"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

A vector is hashed by a few random projections, each cut into cells of one width; the cells together
name its bucket. Neighbours often lie a cell or two away, so a query visits many buckets of each
table: in order of the estimated chance that a neighbour lies there for each vector it would have to
look at. How far to go is measured on a sample of the queries, whose true neighbours are sought among all
vectors, so that a wanted recall is reached whatever the queries have in common. What all tables
yield is ranked by the exact inner product. For inner products, vectors get one more component that
brings all to the same length; then the largest inner product is the smallest distance.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import run_folder

TABLES = 3
PROJECTIONS = 8
# Cells on either side of the middle; outer ones reach to infinity.
OUTER = 1
# Width of a cell in standard deviations of the projections.
WIDTH = 1.2
SEED = 11
SAMPLE_VECTORS = 8_192
SAMPLE_QUERIES = 512
RECALL = 0.94
# How far the tenth of the queries that finds least may stay below the wanted recall.
SLACK = 0.1
# Vectors that one task compares at once: those of neighbouring buckets, or a part of a larger bucket.
BLOCK_VECTORS = 1 << 14
# Queries that a block meets at once, and copies of queries that are made at once.
BATCH_QUERIES = 128
BATCH_COPIES = 4_096


def _normal(z: np.ndarray) -> np.ndarray:
    """Nearly the normal distribution function."""
    return 1 / (1 + np.exp(-np.clip(1.702 * z, -60, 60)))


@dataclass
class Hashing:
    """Projections of all tables, with what is needed to order the buckets for a query."""

    directions: np.ndarray  # tables, projections, dimensions + 1
    shifts: np.ndarray  # tables, projections
    width: np.ndarray  # tables, projections
    spread: np.ndarray  # tables, projections
    norm: float
    likeness: float
    share: float = 1.0

    @staticmethod
    def of(sample: np.ndarray, norm: float, likeness: float, seed: int) -> Hashing:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((TABLES * PROJECTIONS, sample.shape[1] + 1))
        if len(directions) <= sample.shape[1]:
            # Directions at right angles tell more together.
            directions = np.linalg.qr(directions.T)[0].T * np.sqrt(sample.shape[1] + 1)
        directions = directions.reshape(TABLES, PROJECTIONS, -1)
        spread = (_lifted(sample, norm) @ directions.reshape(-1, sample.shape[1] + 1).T).std(axis=0).reshape(TABLES, PROJECTIONS) + 1e-12
        width = WIDTH * spread
        return Hashing(directions, width / 2, width, spread, norm, likeness)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        out = np.zeros((TABLES, len(vectors)), np.int64)
        lifted = _lifted(vectors, self.norm)
        for t in range(TABLES):
            cells = np.floor((lifted @ self.directions[t].T + self.shifts[t]) / self.width[t]).astype(np.int64)
            for k in range(PROJECTIONS):
                out[t] = out[t] * (2 * OUTER + 1) + np.clip(cells[:, k], -OUTER, OUTER) + OUTER
        return out

    def probes(self, queries: np.ndarray, table: int, buckets: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """For each query, which of ``buckets`` it visits: as many as hold ``share`` of all vectors."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        flat = np.c_[queries / norms * self.norm, np.zeros(len(queries))] @ self.directions[table].T
        mean = self.likeness * flat
        score = np.tile(-np.log(sizes), (len(queries), 1))
        rest = buckets.copy()
        for k in range(PROJECTIONS - 1, -1, -1):
            cell = rest % (2 * OUTER + 1) - OUTER
            rest //= 2 * OUTER + 1
            low = np.where(cell == -OUTER, -np.inf, cell * self.width[table, k] - self.shifts[table, k])
            high = np.where(cell == OUTER, np.inf, (cell + 1) * self.width[table, k] - self.shifts[table, k])
            sd = self.spread[table, k] * np.sqrt(max(1 - self.likeness**2, 0.05))
            chance = _normal((high - mean[:, k : k + 1]) / sd) - _normal((low - mean[:, k : k + 1]) / sd)
            score += np.log(np.maximum(chance, 1e-12))
        order = np.argsort(-score, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        visited = np.zeros(score.shape, bool)
        np.put_along_axis(visited, order, before < max(self.share * sizes.sum(), least), axis=1)
        return visited


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with a last component that brings them to length ``norm``."""
    return np.c_[vectors, np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))]


@dataclass
class Truth:
    """The true neighbours of some queries: for each its query's place, inner product and bucket in every table."""

    queries: np.ndarray
    query: np.ndarray
    score: np.ndarray
    buckets: np.ndarray  # tables, neighbours


def fit_share(hashing: Hashing, truth: Truth, tables: list[Blocks], recall: float, least: int) -> Hashing:
    """``hashing`` with the share of visited vectors that reaches ``recall`` for the queries of ``truth``.

    The mean alone would let many easy queries hide a few that find next to nothing, so the tenth that
    finds least has to come within ``SLACK`` of it.
    """
    if not len(truth.query):
        return replace(hashing, share=1.0)
    lengths = np.linalg.norm(truth.queries, axis=1)
    likeness = float(np.clip(np.median(truth.score / lengths[truth.query]) / hashing.norm, 0.05, 0.95))
    wanted = np.bincount(truth.query, minlength=len(truth.queries))
    asking = wanted > 0
    places = [np.searchsorted(t.names, own) for t, own in zip(tables, truth.buckets, strict=True)]
    low, high = 1, 50
    while low < high:
        middle = (low + high) // 2
        tried = replace(hashing, likeness=likeness, share=middle / 50)
        hit = np.zeros(len(truth.query), bool)
        for t, (table, place) in enumerate(zip(tables, places, strict=True)):
            for start in range(0, len(truth.queries), BATCH_QUERIES):
                own = (truth.query >= start) & (truth.query < start + BATCH_QUERIES)
                visited = tried.probes(truth.queries[start : start + BATCH_QUERIES], t, table.names, table.sizes, least)
                hit[own] |= visited[truth.query[own] - start, place[own]]
        found = np.sort((np.bincount(truth.query, hit, len(truth.queries)) / np.maximum(wanted, 1))[asking])
        if found.mean() >= recall and found[: -(-len(found) // 10)].mean() >= recall - SLACK:
            high = middle
        else:
            low = middle + 1
    return replace(hashing, likeness=likeness, share=low / 50)


def _clean(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """Ids and vectors (as bytes) of the rows that take part."""

    def run(batches):
        for batch in batches:
            values = batch.column(1)
            sizes = values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            fit = pa.array(sizes == dimensions)
            ids, values = batch.column(0).filter(fit), values.filter(fit)
            flat = values.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            good = np.isfinite(flat).all(axis=1) & (flat != 0).any(axis=1)
            kept = pa.array([row.tobytes() for row in flat[good]], pa.binary())
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), kept], ["id", "vector"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.where(F.col(id_col).isNotNull()).select(id_col, vector_col).mapInArrow(run, f"id {kind}, vector binary")


def _matrix(column, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dimensions)


def _rows(found: list, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(r.vector) for r in found), np.float64).reshape(-1, dimensions)


def _truth(known: DataFrame, cells, ids: np.ndarray, queries: np.ndarray, k: int) -> Truth:
    """The ``k`` nearest of all vectors for a few queries, found by comparing them with every one."""
    sent = known.sparkSession.sparkContext.broadcast((ids, queries))
    names = [f"bucket{t}" for t in range(TABLES)]

    def run(batches):
        asked, q = sent.value
        scores, buckets = np.empty((len(q), 0)), np.empty((TABLES, len(q), 0), np.int64)
        for batch in batches:
            x = _matrix(batch.column("vector"), q.shape[1])
            new = np.where(batch.column("id").to_numpy() == asked[:, None], -np.inf, q @ x.T)
            own = np.broadcast_to(cells.value.buckets(x)[:, None], (TABLES, *new.shape))
            if new.shape[1] > k:
                best = np.argpartition(-new, k - 1, axis=1)[:, :k]
                new, own = np.take_along_axis(new, best, 1), np.take_along_axis(own, best[None], 2)
            scores, buckets = np.c_[scores, new], np.concatenate([buckets, own], axis=2)
            if scores.shape[1] > k:
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, buckets = np.take_along_axis(scores, best, 1), np.take_along_axis(buckets, best[None], 2)
        row, column = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (row, scores[row, column], *buckets[:, row, column])], ["query", "score", *names])

    near = known.mapInArrow(run, f"query bigint, score double, {', '.join(f'{n} bigint' for n in names)}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), *names))
    found = near.withColumn("rank", rank).where(F.col("rank") <= k).collect()
    buckets = np.array([[r[n] for r in found] for n in names], np.int64)
    return Truth(queries, np.array([r.query for r in found], np.int64), np.array([r.score for r in found]), buckets)


def _best(asked: np.ndarray, q: np.ndarray, wanted: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best of a block's vectors for each query: by inner product, then by id.

    ``wanted`` tells which vectors lie in buckets that a query visits.
    """
    scores = np.where(wanted & (ids != asked[:, None]), q @ x.T, -np.inf)
    n = min(k, len(x))
    floor = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
    out: tuple[list, list, list] = ([], [], [])
    for row, least in enumerate(floor):
        # All that reach the last place, or miss it by rounding, so that ties go to the smaller id.
        hit = np.flatnonzero((scores[row] >= least - 1e-12 * abs(least)) & np.isfinite(scores[row])) if np.isfinite(least) else np.flatnonzero(np.isfinite(scores[row]))
        exact = (x[hit] * q[row]).sum(axis=1)
        order = np.lexsort((ids[hit], -exact))[:k]
        out[0].append(np.full(len(order), asked[row]))
        out[1].append(ids[hit[order]])
        out[2].append(exact[order])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "id", "score"])


@dataclass
class Blocks:
    """The buckets of one table in blocks of bounded size: ``first`` block of each, and in how many it is."""

    names: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    @staticmethod
    def of(names: np.ndarray, sizes: np.ndarray) -> Blocks:
        first, parts, at, room = [], [], -1, 0
        for size in sizes:
            if size > room:
                at, room = at + 1, BLOCK_VECTORS
            parts.append(max(1, -(-int(size) // BLOCK_VECTORS)))
            first.append(at)
            at, room = at + parts[-1] - 1, room - size if parts[-1] == 1 else 0
        return Blocks(names, sizes, np.array(first, np.int64), np.array(parts, np.int64))

    def visits(self, visited: np.ndarray):
        """Query, block and flags of the buckets that the query wants there, in batches of bounded size."""
        for at in np.unique(self.first):
            low, high = np.searchsorted(self.first, [at, at + 1])
            row = np.flatnonzero(visited[:, low:high].any(axis=1))
            flags = [f.tobytes() for f in visited[row, low:high]]
            for part in range(self.parts[low]):
                yield row, at + part, flags


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` (from 1), ``id_col``, ``score``.

    ``queries`` holds rows of ``vectors`` or others, with the same columns; ids are unique integers. A vector
    is no neighbour of the query of its own id. ``score`` is the inner product in double precision,
    and ties go to the smaller id. Vectors that are null, all zero, of another length than most, or
    have a null or non-finite component take no part, and neither do rows without an id. The index
    holds every vector. The width of its cells is fitted on ``SAMPLE_VECTORS`` of them, and the share of
    buckets to visit on ``SAMPLE_QUERIES`` of the queries, which are compared with every vector.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    common = vectors.groupBy(F.size(vector_col).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    dimensions = common.n if common else 1
    for name, rows in (("vectors", vectors), ("queries", queries)):
        _clean(rows, id_col, vector_col, dimensions).write.parquet(f"{folder}/{name}")
    known, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    kind = known.schema["id"].dataType.simpleString()

    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()
    tried = asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).collect()
    if not sample or not tried:
        return asked.limit(0).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    def norms(batches):
        for batch in batches:
            found = np.linalg.norm(_matrix(batch.column(0), dimensions), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([found.max(initial=0.0)])], ["norm"])

    norm = known.select("vector").mapInArrow(norms, "norm double").agg(F.max("norm")).first()[0]
    hashing = Hashing.of(_rows(sample, dimensions), norm, 0.5, SEED)
    cells = spark.sparkContext.broadcast(hashing)

    def hashed(batches):
        for batch in batches:
            found = cells.value.buckets(_matrix(batch.column("vector"), dimensions))
            for t in range(TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, t)), pa.array(found[t])], ["table", "bucket"])

    # At most (2 * OUTER + 1) ** PROJECTIONS buckets in each table, whatever the number of vectors.
    counted = known.mapInArrow(hashed, "table bigint, bucket bigint").groupBy("table", "bucket").count().collect()
    tables = []
    for t in range(TABLES):
        own = sorted((r.bucket, r["count"]) for r in counted if r.table == t)
        tables.append(Blocks.of(np.array([b for b, _ in own]), np.array([n for _, n in own])))
    dealt_to = spark.sparkContext.broadcast(tables)
    truth = _truth(known, cells, np.array([r.id for r in tried]), _rows(tried, dimensions), k)
    sent = spark.sparkContext.broadcast(fit_share(hashing, truth, tables, recall, 50 * k))
    schema = f"table bigint, block bigint, place bigint, id {kind}, vector binary, wanted binary"
    names = ["table", "block", "place", "id", "vector", "wanted"]

    def held(batches):
        """Each vector in its block of every table, with the place of its bucket there."""
        for batch in batches:
            found = sent.value.buckets(_matrix(batch.column("vector"), dimensions))
            spread = np.array([zlib.crc32(str(i).encode()) for i in batch.column("id").to_pylist()], np.int64)
            for t, blocks in enumerate(dealt_to.value):
                bucket = np.searchsorted(blocks.names, found[t])
                block = blocks.first[bucket] + spread % blocks.parts[bucket]
                place = bucket - np.searchsorted(blocks.first, blocks.first[bucket])
                columns = [np.full(len(block), t), block, place]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *batch.columns, pa.nulls(len(block), pa.binary())], names)

    def probed(batches):
        """Each query once for every block in which it visits buckets."""
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_QUERIES):
                part = batch.slice(low, BATCH_QUERIES)
                q = _matrix(part.column("vector"), dimensions)
                for t, blocks in enumerate(dealt_to.value):
                    waiting, rows = [], 0
                    for row, block, flags in blocks.visits(sent.value.probes(q, t, blocks.names, blocks.sizes, 50 * k)):
                        fixed = [pa.array(np.full(len(row), c)) for c in (t, block, -1)]
                        waiting.append(pa.RecordBatch.from_arrays([*fixed, *part.take(pa.array(row)).columns, pa.array(flags, pa.binary())], names))
                        rows += len(row)
                        if rows >= BATCH_COPIES:
                            yield from waiting
                            waiting, rows = [], 0
                    yield from waiting

    def compared(batches):
        at, members, block = None, [], None
        for batch in batches:
            table, number, place = (batch.column(c).to_numpy() for c in ("table", "block", "place"))
            changes = np.flatnonzero((table[1:] != table[:-1]) | (number[1:] != number[:-1]) | ((place[1:] < 0) != (place[:-1] < 0))) + 1
            for low, high in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if low == high:
                    continue
                if at != (table[low], number[low]):
                    at, members, block = (table[low], number[low]), [], None
                if place[low] >= 0:
                    members.append((place[low:high], batch.column("id").slice(low, high - low).to_numpy(), _matrix(batch.column("vector").slice(low, high - low), dimensions)))
                    continue
                if members:
                    block, members = [np.concatenate(c) for c in zip(*members, strict=True)], []
                for start in range(low, high if block else low, BATCH_QUERIES):
                    some = batch.slice(start, min(BATCH_QUERIES, high - start))
                    flags = np.frombuffer(b"".join(some.column("wanted").to_pylist()), bool).reshape(some.num_rows, -1)
                    yield _best(some.column("id").to_numpy(), _matrix(some.column("vector"), dimensions), flags[:, block[0]], block[1], block[2], k)

    both = known.mapInArrow(held, schema).unionByName(asked.mapInArrow(probed, schema))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(tasks, "table", "block").sortWithinPartitions("table", "block", F.when(F.col("place") < 0, 1).otherwise(0))
    found = dealt.mapInArrow(compared, f"query_id {kind}, id {kind}, score double")
    # Several tables may find the same vector.
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
