"""Near duplicates among embeddings, found with spherical-cap filters.

A filter is a direction; a vector passes it if their inner product is large enough. Directions are the
sums of one random code word for each half of the (rotated) vector, so a vector's filters are listed
from two short tables without looking at all of them. Each vector lives at its best filter and visits
all filters nearly as good for it; since a near copy's best filter is one of these, every link is seen
from both ends, and no pair is met twice from the same end.

Large groups of near copies would still make every member meet every other. Where many vectors live at
one filter, all that lie within half the angle of a link from a common centre form a family: they are
linked for certain, without being compared. Only vectors near a family but outside it meet its members.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.components import components
from turnstile.llm.vectors import matrix
from turnstile.operators.joins import hot_keys, salted_join
from turnstile.session import run_folder

LIKENESS = 0.98
# Vectors that live at a filter, on average, and the bounds of the number of code words for this.
PER_FILTER = 256
LEAST_WORDS, MOST_WORDS = 16, 256
# How much worse than its best a filter may be for a visit, in standard deviations of the difference
# that a link makes: about one link in a million at the very limit of likeness is not seen from an end.
SLACK = 4.0
# Vectors of a filter's first word that meet in one task at once; visitors come to every such block.
BLOCK = 1 << 14
VISITORS = 1 << 12
PRODUCTS = 1 << 22
# A filter with so many vectors may hold a family; at most so many families, from so many vectors each.
CROWD = 512
FAMILIES = 1_000
FAMILY_SAMPLE = 32
MARGIN = 1e-9


@dataclass
class Caps:
    rotation: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    slack: float

    @staticmethod
    def of(dimensions: int, vectors: int, likeness: float, seed: int = 13) -> Caps:
        rng = np.random.default_rng(seed)
        count = int(np.clip(2 ** np.ceil(np.log2(max(vectors / PER_FILTER, 1)) / 2), LEAST_WORDS, MOST_WORDS))
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        words = []
        for size in (dimensions // 2, dimensions - dimensions // 2):
            drawn = rng.standard_normal((count, size))
            words.append(drawn / (np.linalg.norm(drawn, axis=1, keepdims=True) + 1e-300) / np.sqrt(2))
        return Caps(rotation, (words[0], words[1]), SLACK * np.sqrt(2 - 2 * likeness) * np.sqrt(2 / dimensions))

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned, size = unit @ self.rotation, self.words[0].shape[1]
        return turned[:, :size] @ self.words[0].T, turned[:, size:] @ self.words[1].T

    def homes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and second word of each vector's best filter."""
        first, second = self.halves(unit)
        return first.argmax(axis=1), second.argmax(axis=1)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All filters that vectors visit: the vector, the first word, and a row of flags for the second."""
        first, second = self.halves(unit)
        best = second.max(axis=1, keepdims=True)
        least = first.max(axis=1, keepdims=True) + best - self.slack
        row, word = np.nonzero(first + best >= least)
        return row, word, second[row] >= least[row] - first[row, word][:, None]


def _units(vectors: pa.Array, kind: str, size: int) -> np.ndarray:
    """Vectors, given as the bytes of their components, as rows of length one."""
    rows = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(-1, size).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node of each node's group, given links between ``a`` and ``b``."""
    root = np.arange(nodes)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class _Cell:
    """Vectors that live in one cell; ``meet`` links them with visitors, batch by batch."""

    def __init__(self, table: pa.Table, kind: str, size: int, likeness: float):
        order = np.argsort(table.column("word").to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        self.kind, self.size, self.likeness = kind, size, likeness
        self.ids, self.weights, self.word = (table.column(c).to_numpy() for c in ("id", "weight", "word"))
        self.unit = _units(table.column("vector"), kind, size)
        self.links = np.zeros(len(self.ids), np.int64)

    def meet(self, visitors: pa.Table, family: bool) -> pa.RecordBatch:
        """Links of this batch as a forest; visitors of a family also get their links counted."""
        ids, weights = visitors.column("id").to_numpy(), visitors.column("weight").to_numpy()
        unit = _units(visitors.column("vector"), self.kind, self.size)
        flags = None if family else np.frombuffer(b"".join(visitors.column("words").to_pylist()), bool).reshape(len(ids), -1)
        own, other = [], []
        starts = np.flatnonzero(np.r_[True, self.word[1:] != self.word[:-1]])
        for low, high in zip(starts, [*starts[1:], len(self.word)], strict=True):
            come = np.arange(len(ids)) if family else np.flatnonzero(flags[:, self.word[low]])
            step = max(1, PRODUCTS // (high - low))
            for at in range(0, len(come), step):
                some = come[at : at + step]
                row, column = np.nonzero(self.unit[low:high] @ unit[some].T >= self.likeness)
                row, column = row + low, some[column]
                differ = self.ids[row] != ids[column]
                row, column = row[differ], column[differ]
                self.links += np.bincount(row, weights[column], len(self.ids)).astype(np.int64)
                if len(row):
                    root = _forest(row, column + len(self.ids), len(self.ids) + len(ids))
                    node = np.flatnonzero(root != np.arange(len(root)))
                    own.append(node)
                    other.append(root[node])
                    if family:
                        counted = np.bincount(column, self.weights[row], len(ids)).astype(np.int64)
                        seen = np.flatnonzero(counted)
                        own.append(seen + len(self.ids))
                        other.append(-counted[seen])
        everyone = np.concatenate([self.ids, ids])
        node = np.concatenate(own) if own else np.zeros(0, np.int64)
        value = np.concatenate(other) if other else np.zeros(0, np.int64)
        return _found(everyone[node], np.where(value < 0, 0, everyone[np.maximum(value, 0)]), np.maximum(-value, 0))

    def total(self) -> pa.RecordBatch:
        seen = np.flatnonzero(self.links)
        return _found(self.ids[seen], np.zeros(len(seen), np.int64), self.links[seen])


def _found(ids: np.ndarray, other: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Rows that either link ``id`` with ``other``, or count ``links`` of ``id``."""
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(other, pa.int64(), mask=links > 0), pa.array(links, pa.int64())], ["id", "other", "links"])


def near_copies(vectors: DataFrame, likeness: float = LIKENESS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors of one label whose cosine is at least ``likeness``.

    Returns for each row ``id_col``, ``n_links`` (other vectors linked with it), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (it has that id). Ids are whole
    numbers and unique. Vectors that are null, all zero, of another length than most, or have a null or
    non-finite component link with nothing, and neither do rows without a label or an id. Equal vectors
    are linked without being compared.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-copies")
    common = vectors.groupBy(F.size(vector_col).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    size = common.n if common else 1
    number = F.col(id_col).cast("bigint").alias("id")
    double = vectors.schema[vector_col].dataType.elementType.simpleString() != "float"
    kind = "<f8" if double else "<f4"
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    fit = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) == size) & finite & F.exists(vector_col, lambda c: c != 0)
    fit = F.coalesce(fit, F.lit(False))

    def as_bytes(batches):
        for batch in batches:
            rows = matrix(batch.column(2), size).astype(kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "label", "vector"])

    rows = vectors.where(fit).select(number, F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.mapInArrow(as_bytes, "id bigint, label string, vector binary").withColumn("digest", F.sha2(F.concat(F.encode("label", "utf-8"), F.lit(b"\0"), "vector"), 256))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    different = rows.groupBy("digest", "label").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))

    caps = spark.sparkContext.broadcast(Caps.of(size, rows.count(), likeness))

    def settled(batches):
        for batch in batches:
            first, second = caps.value.homes(_units(batch.column("vector"), kind, size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)], [*batch.schema.names, "cell", "word"])

    schema = "digest string, label string, id bigint, weight bigint, vector binary, cell bigint, word bigint"
    different.mapInArrow(settled, schema).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")

    centres = _centres(different, kind, size)
    sent = spark.sparkContext.broadcast(centres)
    inner = np.sqrt((1 + likeness) / 2)
    outer = 4 * inner**3 - 3 * inner

    def placed(batches):
        """Each vector where it lives and everywhere it visits. Families are cells below nought."""
        for batch in batches:
            unit, label = _units(batch.column("vector"), kind, size), np.array(batch.column("label").to_pylist(), object)
            cell, word = (batch.column(c).to_numpy().copy() for c in ("cell", "word"))
            own = np.full(len(unit), -1)
            likely = np.full((len(unit), len(sent.value)), -1.0)
            for name in {n for n, _ in sent.value}:
                here, there = np.flatnonzero(label == name), [k for k, (n, _) in enumerate(sent.value) if n == name]
                likely[np.ix_(here, there)] = unit[here] @ np.array([sent.value[k][1] for k in there]).T
            if len(sent.value):
                inside = likely >= inner + MARGIN
                own = np.where(inside.any(axis=1), inside.argmax(axis=1), -1)
            cell, word = np.where(own >= 0, -1 - own, cell), np.where(own >= 0, 0, word)
            yield _copies(batch, np.arange(len(unit)), cell, word, None)
            near, family = np.nonzero((likely >= outer - MARGIN) & (np.arange(len(sent.value)) > own[:, None]))
            yield _copies(batch, near, -1 - family, np.full(len(near), -1), None)
            alone = np.flatnonzero(own < 0)
            for low in range(0, len(alone), 1_024):
                some = alone[low : low + 1_024]
                row, first, flags = caps.value.visits(unit[some])
                yield _copies(batch, some[row], first, np.full(len(row), -1), flags)

    places = different.select("label", "id", "weight", "vector", "cell", "word").mapInArrow(placed, "label string, id bigint, weight bigint, vector binary, cell bigint, word bigint, words binary")
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    lives = F.col("word") >= 0
    # Cells with more than a block of vectors: at most one for each BLOCK vectors.
    large = places.where(lives).groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    spread = F.when(lives, F.array(F.pmod(F.xxhash64("id"), blocks))).otherwise(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    dealt = places.join(large, ["label", "cell"], "left").withColumn("block", F.explode(spread)).drop("blocks")
    dealt = dealt.repartition("label", "cell", "block").sortWithinPartitions("label", "cell", "block", F.when(lives, 0).otherwise(1))

    def met(batches):
        at, living, cell = None, [], None
        for batch in batches:
            label, number, block, word = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "cell", "block", "word"))
            changes = np.flatnonzero((label[1:] != label[:-1]) | (number[1:] != number[:-1]) | (block[1:] != block[:-1]) | ((word[1:] < 0) != (word[:-1] < 0))) + 1
            for low, high in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if high == low:
                    continue
                if at != (label[low], number[low], block[low]):
                    if cell:
                        yield cell.total()
                    at, living, cell = (label[low], number[low], block[low]), [], None
                some = pa.Table.from_batches([batch.slice(low, high - low)])
                if word[low] >= 0:
                    living.append(some)
                    continue
                if living:
                    cell, living = _Cell(pa.concat_tables(living).combine_chunks(), kind, size, likeness), []
                for start in range(0, some.num_rows if cell else 0, VISITORS):
                    yield cell.meet(some.slice(start, VISITORS), number[low] < 0)
        if cell:
            yield cell.total()

    dealt.mapInArrow(met, "id bigint, other bigint, links bigint").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    # At most FAMILIES rows.
    families = places.where(lives & (F.col("cell") < 0)).groupBy("label", "cell").agg(F.min("id").alias("other"), F.sum("weight").alias("links"))
    related = places.where(lives & (F.col("cell") < 0)).join(F.broadcast(families), ["label", "cell"]).select("id", "other", (F.col("links") - F.col("weight")).alias("links"))
    counted = found.where("links > 0").unionByName(related, allowMissingColumns=True).groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("other is not null").unionByName(related).select(F.col("id").alias("a"), F.col("other").alias("b"))
    roots = components(edges.distinct()).select(F.col("node").alias("id"), "root")
    groups = different.select("digest", "id", "weight").join(counted, "id", "left").join(roots, "id", "left")
    groups = groups.select("digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    copies = rows.groupBy("digest").count()
    linked = salted_join(rows.select("id", "digest"), groups, "digest", hot_keys(copies, "digest", "count"), ["id"], 32, "inner")
    others = vectors.where(~fit).select(number, F.lit(0).cast("bigint").alias("n_links"), number.alias("component_id"))
    done = linked.select("id", "n_links", "component_id").unionByName(others)
    return done.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _copies(batch: pa.RecordBatch, row: np.ndarray, cell: np.ndarray, word: np.ndarray, flags: np.ndarray | None) -> pa.RecordBatch:
    """Rows of ``batch`` for the cells they live in (``word`` from nought) or visit (below nought)."""
    picked = batch.select(["label", "id", "weight", "vector"]).take(pa.array(row))
    words = pa.nulls(len(row), pa.binary()) if flags is None else pa.array([f.tobytes() for f in flags], pa.binary())
    return pa.RecordBatch.from_arrays([*picked.columns, pa.array(cell, pa.int64()), pa.array(word, pa.int64()), words], ["label", "id", "weight", "vector", "cell", "word", "words"])


def _centres(different: DataFrame, kind: str, size: int) -> list[tuple[str, np.ndarray]]:
    """Label and direction of the middle of crowded filters, the largest first.

    It is the mean of a few of a filter's vectors. A centre that isn't in the middle makes more
    comparisons, never other results.
    """
    keys = ["label", "cell", "word"]
    crowded = different.groupBy(*keys).count().where(F.col("count") >= CROWD).orderBy(F.desc("count"), *keys).limit(FAMILIES)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))
    picked = different.join(F.broadcast(crowded), keys).withColumn("place", place).where(F.col("place") <= FAMILY_SAMPLE)
    groups: dict[tuple, list] = {}
    for r in picked.select(*keys, "count", "vector").collect():
        groups.setdefault((-r["count"], r.label, r.cell, r.word), []).append(bytes(r.vector))
    means = [(key[1], _units(pa.array(groups[key], pa.binary()), kind, size).mean(axis=0)) for key in sorted(groups)]
    return [(label, mean / np.linalg.norm(mean)) for label, mean in means if np.linalg.norm(mean) > 0]
