"""Near duplicates: a similarity join on sets of word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least a
threshold. Texts with equal sets are joined first, so that only distinct sets are compared.

Sets are dealt into tiles: by size band, since linked sets differ in size by a bounded factor, and by
keys made of minimum hashes, of which two linked sets share at least one but for a chance of
``(1 - threshold ** KEY_ROWS) ** KEYS``: 3e-10 at 0.75. In a tile, sets are compared by hashed bitmaps:
every bit in which two bitmaps differ stands for at least one shingle that only one set has, which
bounds the overlap from above. Pairs that pass are decided by intersecting the sorted sets.

A large family of near copies must not be compared pair by pair. A first pass therefore proposes for
each set only the most similar leader of its tile, where the sets that share tiles with the most others
lead: the text that a family was copied from does. A tile that is too large for one task is cut into
blocks, and the leaders of its blocks meet in further rounds until one block holds them. The links found that way make groups. A second pass compares all sets of a tile that are still in different groups, so no group is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import components
from turnstile.llm.frames import free_name, text_bytes
from turnstile.llm.shingles import mixed, shingle_set
from turnstile.operators.joins import bounded_broadcast, hot_keys, salted_join
from turnstile.session import run_folder

THRESHOLD_PERCENT = 75
KEYS = 40
KEY_ROWS = 3
# Sets that are compared with each other at once; a larger tile is cut into blocks.
BLOCK_SETS = 20_000
HOT_TASKS = 32

_FACTORS = mixed(np.arange(1, KEYS * KEY_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_MIN_BITS = 64


def set_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set: each combines ``KEY_ROWS`` minimum hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[at : at + 512]).min(axis=1), out=least)
    rows = least.reshape(KEYS, KEY_ROWS)
    total = np.arange(KEYS, dtype=np.uint64)
    for k in range(KEY_ROWS):
        total = mixed(total * np.uint64(0x100000001B3) + rows[:, k])
    return total.view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Hashed bitmap of a set as 64-bit words, with four to eight bits for each shingle."""
    bits = max(_MIN_BITS, 4 << (len(shingles) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(shingles >> np.uint64(65 - bits.bit_length())).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def _folded(words: np.ndarray, length: int) -> np.ndarray:
    """The bitmap that the same set has with ``length`` words: neighbouring bits are joined."""
    while len(words) > length:
        words = np.packbits(np.unpackbits(words.view(np.uint8)).reshape(-1, 2).max(axis=1)).view(np.uint64)
    return words


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each row its set's size and digest, and what tiles need: keys and bitmap."""

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            sizes, digests, keys, maps = [], [], [], []
            for low, high in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
                found = shingle_set(data[low:high])
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(set_keys(found) if len(found) else np.zeros(0, np.int64))
                maps.append(bitmap(found).tobytes() if len(found) else b"")
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(maps, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "digest", "keys", "bitmap"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_shingles bigint, digest binary, keys array<bigint>, bitmap binary")


def _postings(sets: DataFrame, threshold: int) -> DataFrame:
    """Sets in their tiles: a key and a size band. Each set also visits the next larger band."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(math.log(100 / threshold))).cast("bigint")
    rows = sets.select("digest", "n_shingles", band.alias("_band"), F.explode("keys").alias("key"))
    tiles = rows.select("digest", "n_shingles", "key", F.explode(F.array(F.lit(0), F.lit(1))).alias("visitor"), "_band")
    return tiles.select("digest", "n_shingles", "key", F.xxhash64("key", F.col("_band") + F.col("visitor")).alias("tile"), "visitor")


class _Tile:
    """The sets of one tile, or of one pair of its blocks, as they come."""

    def __init__(self, key):
        self.key = key
        self.rows: list[tuple] = []


def _similar(a: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Which of ``others`` may be linked with ``a``, going by sizes and differing bits; the closest first."""
    differ = np.bitwise_count(others ^ a).sum(axis=1, dtype=np.int64)
    both = sizes + size
    # The overlap is at most (both - differ) / 2, and a link needs threshold / (100 + threshold) of both.
    fits = (both - differ) * (100 + threshold) >= 2 * threshold * both
    found = np.flatnonzero(fits & (100 * np.minimum(sizes, size) >= threshold * np.maximum(sizes, size)))
    return found[np.argsort(differ[found], kind="stable")]


def _leader_pairs(rows: list[tuple], threshold: int):
    """For each set the most similar leader; a set of the tile's own band without one becomes a leader."""
    length = min(len(r[2]) for r in rows) // 8
    leaders, sizes, names = np.zeros((8, length), np.uint64), np.zeros(8, np.int64), []
    for digest, size, data, visitor, _ in sorted(rows, key=lambda r: (r[3], -r[4], r[0])):
        words, n = _folded(np.frombuffer(data, np.uint64), length), len(names)
        near = _similar(words, size, leaders[:n], sizes[:n], threshold) if n else ()
        if len(near):
            yield digest, names[near[0]]
        elif not visitor:
            if n == len(sizes):
                leaders, sizes = np.r_[leaders, np.zeros_like(leaders)], np.r_[sizes, np.zeros_like(sizes)]
            leaders[n], sizes[n] = words, size
            names.append(digest)


def _open_pairs(rows: list[tuple], threshold: int):
    """All similar pairs of sets that are in different groups and, if cut, in different blocks.

    Sets that share several keys meet in as many tiles; the tile of the first such key has the pair.
    """
    length = min(len(r[2]) for r in rows) // 8
    maps = np.stack([_folded(np.frombuffer(r[2], np.uint64), length) for r in rows])
    sizes, visitor = np.array([r[1] for r in rows]), np.array([r[3] for r in rows])
    _, group = np.unique([r[4] for r in rows], return_inverse=True)
    block, cut = np.array([r[5] for r in rows]), rows[0][6]
    keys, own = np.array([r[7] for r in rows]), rows[0][8]
    for i in np.flatnonzero(visitor == 0):
        # Pairs within the band are met once, by the earlier row; visitors by every row of the band.
        other = np.flatnonzero((group != group[i]) & ((visitor == 1) | (np.arange(len(rows)) > i)) & (~cut | (block != block[i])))
        other = other[_similar(maps[i], sizes[i], maps[other], sizes[other], threshold)]
        for j in other[keys[i][(keys[other] == keys[i]).argmax(axis=1)] == own]:
            yield rows[i][0], rows[j][0]


def _proposed(tiles: DataFrame, propose, threshold: int) -> DataFrame:
    """Pairs ``a`` and ``b`` that ``propose`` finds in each tile, as it gives them, with their ``tile``."""

    def run(batches):
        tile = None

        def found():
            pairs = sorted(set(propose(tile.rows, threshold))) if len(tile.rows) > 1 else []
            columns = [pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array([tile.key] * len(pairs), pa.int64()), *columns], ["tile", "a", "b"])

        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if tile is None or tile.key != key:
                    if tile:
                        yield found()
                    tile = _Tile(key)
                tile.rows.append(tuple(row))
        if tile:
            yield found()

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "tile bigint, a binary, b binary")


def _distinct_pairs(proposed: DataFrame) -> DataFrame:
    return proposed.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _leader_rounds(rest: DataFrame, kept: Callable[[DataFrame, str], DataFrame], threshold: int) -> DataFrame:
    """Sets with their leaders in tiles of more than ``BLOCK_SETS`` sets, ``_n`` being their number.

    Each round deals the sets of a tile into blocks; those that lead others there go on to the next.
    They are half of the sets at most, so that the last ones soon share a block.
    """
    found, turn = None, 0
    while not rest.isEmpty():
        block = F.pmod(F.xxhash64("digest", F.lit(turn)), F.ceil(F.col("_n") / BLOCK_SETS))
        dealt = rest.withColumn("_place", F.xxhash64("tile", block))
        led = dealt.select(F.col("_place").alias("tile"), "digest", "n_shingles", "bitmap", "visitor", "mates")
        led = kept(_proposed(led, _leader_pairs, threshold), f"led-{turn}")
        found = led if found is None else found.unionByName(led)
        leaders = led.select(F.col("tile").alias("_place"), F.col("b").alias("digest")).distinct()
        met = dealt.where((F.col("_n") > BLOCK_SETS) & (F.col("visitor") == 0)).join(leaders, ["_place", "digest"]).drop("_place", "_n")
        met = kept(met, f"leaders-{turn}")
        rest = met.join(met.groupBy("tile").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "tile")
        turn += 1
    return found


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str, threshold: int) -> DataFrame:
    """The pairs whose sets are similar enough, by intersecting them."""

    def read(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            found = [shingle_set(data[a:b]).tobytes() for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
            digests = [hashlib.blake2b(x, digest_size=16).digest() for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(found, pa.binary())], ["digest", "shingles"])

    def decide(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("_a").to_pylist(), batch.column("_b").to_pylist(), strict=True):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(sets.select("digest", "id"), "digest")
    wanted = bounded_broadcast(wanted.select(F.col("id").alias("_id")).distinct())
    texts = docs.select(id_col, text_col).join(wanted, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    shingled = texts.select(text_col).mapInArrow(read, "digest binary, shingles binary").dropDuplicates(["digest"])
    first = shingled.select(F.col("digest").alias("a"), F.col("shingles").alias("_a"))
    second = shingled.select(F.col("digest").alias("b"), F.col("shingles").alias("_b"))
    return pairs.join(second, "b").join(first, "a").mapInArrow(decide, "a binary, b binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links of at least ``threshold``
    percent. A text without words, an empty or a null one has no shingles and is linked with nothing.
    Rows with equal sets are always linked. A null id takes part but names a component only if all its
    ids are null. Other columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = kept(_sketches(docs, id_col, text_col), "sketches")
    filled = rows.where("n_shingles > 0")
    sketch = F.struct("n_shingles", "keys", "bitmap")
    sets = filled.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by(sketch, F.coalesce(F.xxhash64("id"), F.lit(0))).alias("_s"))
    sets = kept(sets.select("digest", "id", "copies", "_s.*"), "sets")

    postings = _postings(sets, threshold)
    # A tile without a set of its own band, or with a single set, has no pair.
    shared = postings.groupBy("tile").agg(F.count(F.lit(1)).alias("_n"), F.min("visitor").alias("_v")).where("_n > 1 and _v = 0").select("tile", "_n")
    shared = kept(postings.join(shared, "tile"), "shared-tiles")
    mates = shared.groupBy("digest").agg(F.sum("_n").alias("mates")).join(sets.select("digest", "bitmap"), "digest")
    columns = ["tile", "digest", "n_shingles", "bitmap", "visitor", "mates"]

    led = _proposed(shared.where(F.col("_n") <= BLOCK_SETS).join(mates, "digest").select(*columns), _leader_pairs, threshold)
    large = shared.where(F.col("_n") > BLOCK_SETS)
    if not large.isEmpty():
        led = led.unionByName(_leader_rounds(kept(large.join(mates, "digest").select(*columns, "_n"), "large-tiles"), kept, threshold))
    pairs = kept(_distinct_pairs(led), "leader-pairs")
    links = kept(_links(pairs, sets, docs, id_col, text_col, threshold), "leader-links")
    groups = components(links)

    grouped = shared.select("tile", "key", "digest", "n_shingles", "visitor").join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("_group", F.coalesce("root", "digest")).drop("root")
    mixed_tiles = grouped.groupBy("tile").agg(F.min("_group").alias("_a"), F.max("_group").alias("_b"), F.count(F.lit(1)).alias("_n"))
    mixed_tiles = mixed_tiles.where("_a != _b").select("tile", F.ceil(F.col("_n") / BLOCK_SETS).cast("int").alias("_blocks"))
    cut = grouped.join(mixed_tiles, "tile").withColumn("_block", F.pmod(F.xxhash64("digest"), F.col("_blocks")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    place = F.xxhash64("tile", F.least("_block", "_other"), F.greatest("_block", "_other"))
    cut = cut.join(sets.select("digest", "bitmap", "keys"), "digest").select(place.alias("tile"), "digest", "n_shingles", "bitmap", "visitor", "_group", "_block", (F.col("_block") != F.col("_other")).alias("_apart"), "keys", "key")
    more = kept(_distinct_pairs(_proposed(cut, _open_pairs, threshold)).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    if not more.isEmpty():
        links = links.unionByName(_links(more, sets, docs, id_col, text_col, threshold))
        groups = components(kept(links, "links"))

    rooted = sets.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    found = kept(rooted.join(least, "root").select("digest", "copies", "component_id"), "components")
    hot = hot_keys(found.where("copies > 1"), "digest", "copies")
    joined = salted_join(rows.select("id", "n_shingles", "digest"), found.drop("copies"), "digest", hot, ["id"], HOT_TASKS)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row of each group of near duplicates, with all columns: the one with the smallest id.

    Rows without an id are told apart by their text, and stay only where no row of the group has an
    id. Of rows that repeat both id and text, one stays.
    """
    own, keep = free_name(docs, "own_key"), free_name(docs, "keep_key")
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.unhex(F.md5(F.col(text_col))).alias("digest"))
    marked = docs.withColumn(own, key)
    found = near_duplicates(marked.select(own, text_col), own, text_col, threshold)
    kept = found.where(F.col(own) == F.col("component_id")).select(F.col(own).alias(keep)).distinct()
    return marked.join(kept, F.col(own) == F.col(keep), "left_semi").dropDuplicates([own]).drop(own)
