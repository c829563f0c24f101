"""Exact duplicates through an index of live text digests.

Texts are equal if their SHA-256 is. The index is cut into buckets by digest. Each bucket holds a
cuckoo filter, which tells most new digests from known ones by a few 16-bit fingerprints, and the
stored digests themselves, with which every hit is verified. Unlike a Bloom filter, the cuckoo filter
also forgets digests that are deleted. When it overflows it is made anew at twice the size from the
stored digests. An index can be kept as a table and changed later.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import free_name
from turnstile.operators.joins import hot_keys, salted_join
from turnstile.session import run_folder

# Digests that a bucket is planned for; it may hold more.
BUCKET_KEYS = 4096
SLOTS = 4
MAX_KICKS = 64
# Tasks that the copies of a very common text are spread over.
HOT_TASKS = 32


class CuckooFilter:
    """A set of digests as 16-bit fingerprints, each in one of two places."""

    def __init__(self, places: int = 64, cells: bytes | None = None):
        """``places`` is a power of two; ``cells`` restores a filter from its bytes."""
        self.cells = memoryview(bytearray(cells if cells else 2 * SLOTS * places)).cast("H")
        self.mask = len(self.cells) // SLOTS - 1

    def _seat(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[-2:], "little") or 1, int.from_bytes(digest[8:14], "little") & self.mask

    def _other(self, place: int, print_: int) -> int:
        return place ^ (print_ * 0x5BD1E995 >> 7 & self.mask)

    def _find(self, digest: bytes) -> int:
        print_, place = self._seat(digest)
        for at in (place, self._other(place, print_)):
            for cell in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.cells[cell] == print_:
                    return cell
        return -1

    def __contains__(self, digest: bytes) -> bool:
        """False for a digest that was never added; true for every live one and very few others."""
        return self._find(digest) >= 0

    def add(self, digest: bytes) -> bool:
        """False if there is no room; the filter must then be made anew, as a fingerprint is lost."""
        print_, place = self._seat(digest)
        for turn in range(MAX_KICKS):
            for cell in range(place * SLOTS, place * SLOTS + SLOTS):
                if not self.cells[cell]:
                    self.cells[cell] = print_
                    return True
            if turn:
                cell = place * SLOTS + turn % SLOTS
                self.cells[cell], print_ = print_, self.cells[cell]
            place = self._other(place, print_)
        return False

    def discard(self, digest: bytes) -> None:
        """Forget a digest that was added before."""
        cell = self._find(digest)
        if cell >= 0:
            self.cells[cell] = 0


class _Bucket:
    """One bucket of the index: the filter and, by digest, the largest id and the number of copies."""

    def __init__(self, number: int, cells: bytes | None = None, keys: dict | None = None):
        self.number, self.keys, self.filter = number, keys or {}, CuckooFilter(cells=cells)

    def insert(self, digest: bytes, largest, copies: int) -> None:
        if digest in self.filter and (known := self.keys.get(digest)):
            ids = [x for x in (known[0], largest) if x is not None]
            self.keys[digest] = (max(ids, default=None), known[1] + copies)
            return
        self.keys[digest] = (largest, copies)
        if not self.filter.add(digest):
            self._resize()

    def delete(self, digest: bytes) -> None:
        if digest in self.filter and self.keys.pop(digest, None):
            self.filter.discard(digest)

    def _resize(self) -> None:
        places = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(places)
            if all(map(self.filter.add, self.keys)):
                return
            places *= 2


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch as one row, so that a very common text doesn't flood its bucket."""
    for batch in batches:
        table = pa.table({"digest": batch.column(0), "largest": batch.column(1)}).group_by("digest")
        found = table.aggregate([("largest", "max"), ("largest", "count", pc.CountOptions(mode="all"))])
        yield from found.select(["digest", "largest_max", "largest_count"]).rename_columns(["digest", "largest", "copies"]).combine_chunks().to_batches()


def _changed(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Buckets after their changes, which come sorted: the old bucket, deletions, insertions."""
    bucket = None

    def packed():
        columns = [
            ([bucket.number], pa.int64()),
            ([bucket.filter.cells.tobytes()], pa.binary()),
            ([list(bucket.keys)], pa.list_(pa.binary())),
            ([[k for k, _ in bucket.keys.values()]], pa.list_(id_type)),
            ([[n for _, n in bucket.keys.values()]], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], ["bucket", "cells", "digests", "largest", "copies"])

    for batch in batches:
        old = batch.column("old")
        rows = zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "digest", "largest", "copies")), strict=True)
        for row, (number, kind, digest, largest, copies) in enumerate(rows):
            if bucket is None or bucket.number != number:
                if bucket is not None:
                    yield packed()
                bucket = _Bucket(number)
            if kind == 0:
                had = old[row].as_py()
                bucket = _Bucket(number, had["cells"], dict(zip(had["digests"], zip(had["largest"], had["copies"], strict=True), strict=True)))
            elif kind == 1:
                bucket.delete(digest)
            else:
                bucket.insert(digest, largest, copies)
    if bucket is not None:
        yield packed()


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the SHA-256 of each text as ``digest``; a null text equals an empty one."""
    return docs.select(id_col, F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"))


def update_index(
    inserted: DataFrame, id_col: str = "doc_id", index: DataFrame | None = None, deleted: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """An index with the digests of ``deleted`` taken out and then those of ``inserted`` put in.

    ``inserted`` has ``id_col`` and ``digest``, ``deleted`` has ``digest``. Without ``index`` a new one
    begins, with ``buckets`` buckets or as many as its rows need; a later change must name the same
    number. Deleting an unknown digest does nothing.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = inserted.schema[id_col].dataType
    kind, arrow = id_type.simpleString(), to_arrow_type(id_type)
    buckets = buckets or max(1, -(-inserted.count() // BUCKET_KEYS))
    old = f"struct<cells:binary,digests:array<binary>,largest:array<{kind}>,copies:array<bigint>>"
    number = F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint"), F.lit(buckets)).alias("bucket")
    combined = inserted.select("digest", id_col).mapInArrow(_combined, f"digest binary, largest {kind}, copies bigint")
    changes = combined.select(number, F.lit(2).alias("kind"), "digest", "largest", "copies", F.lit(None).cast(old).alias("old"))
    if deleted is not None:
        changes = changes.unionByName(deleted.select(number, F.lit(1).alias("kind"), "digest"), allowMissingColumns=True)
    if index is not None:
        kept = index.select("bucket", F.lit(0).alias("kind"), F.struct("cells", "digests", "largest", "copies").alias("old"))
        changes = changes.unionByName(kept, allowMissingColumns=True)
    schema = f"bucket bigint, cells binary, digests array<binary>, largest array<{kind}>, copies array<bigint>"
    return changes.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(lambda b: _changed(b, arrow), schema)


def stored_texts(index: DataFrame) -> DataFrame:
    """The live digests of an index: ``digest``, ``keep_id`` (largest id) and ``group_size``."""
    each = index.select(F.explode(F.arrays_zip("digests", "largest", "copies")).alias("_k"))
    return each.select(F.col("_k.digests").alias("digest"), F.col("_k.largest").alias("keep_id"), F.col("_k.copies").alias("group_size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its group of equal texts: ``id_col``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    The row with the largest id stays; a null id is smaller than any other. Rows that repeat both id
    and text are all marked as kept (:func:`without_copies` leaves one). Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    digests(docs, id_col, text_col).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    update_index(rows, id_col).write.parquet(f"{folder}/index")
    groups = stored_texts(spark.read.parquet(f"{folder}/index"))
    hot = hot_keys(groups.where("group_size > 1"), "digest", "group_size")
    found = salted_join(rows, groups, "digest", hot, [id_col], HOT_TASKS)
    return found.select(id_col, "digest", "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all columns: the one with the largest id."""
    digest, keep_id, keep = (free_name(docs, name) for name in ("digest", "keep_id", "keep_digest"))
    groups = duplicate_groups(docs, id_col, text_col).where("kept")
    kept = groups.select(F.col(id_col).alias(keep_id), F.col("digest").alias(keep)).distinct()
    marked = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    same = F.col(id_col).eqNullSafe(F.col(keep_id)) & (F.col(digest) == F.col(keep))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)
