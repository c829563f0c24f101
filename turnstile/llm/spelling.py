"""Spelling variants: words that differ by one letter from a more frequent one.

Two words one edit apart have nearly the same letter counts: their squared distance is at most two.
These distances come from products of matrices of letter counts, block by block. A block holds the
words of one length with equal numbers of letters in each of a few classes, so a word only has to meet
the blocks next to its own. Pairs that are near enough are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import run_folder

LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word is taken for a variant of another that is so many times as frequent.
RATIO = 2
# Classes that letters are dealt to by their code; with more, blocks are smaller and have more neighbours.
CLASSES = 6
# Columns of letter counts. Letters that share one only seem nearer than they are.
COLUMNS = 96
# Words of a block that meet in one task, and products taken at once: few enough for a core's cache.
BLOCK = 1 << 14
PRODUCTS = 1 << 18


def count_words(texts: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the longer and more frequent words of all texts.

    Words are the longest runs of Latin letters, with A to Z in lower case. A null text has none.
    """
    runs = texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), 1)).alias("run"))
    # Each different run is put in lower case once.
    counted = runs.where(F.char_length("run") >= least_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one after the other, and the length of each word."""
    listed = words.to_pylist()
    return np.frombuffer("".join(listed).encode("utf-32-le"), np.uint32), np.array([len(w) for w in listed], np.int64)


def _counts(words: pa.Array, columns: int) -> np.ndarray:
    """How often each word has each code point, by its remainder."""
    codes, lengths = _codes(words)
    place = np.repeat(np.arange(len(lengths)), lengths) * columns + codes % columns
    return np.bincount(place, minlength=len(lengths) * columns).reshape(-1, columns)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where one edit makes the word in a row of ``b`` of that in ``a``: words of ``b`` are as long or one longer.

    Rows hold code points. Words of equal length may differ in one place. A longer word must have the
    shorter one's beginning and its end, which together make up the whole.
    """
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(axis=1)
    end = np.logical_and.accumulate(a[:, ::-1] == b[:, :0:-1], axis=1).sum(axis=1)
    return start + end >= size


def _steps() -> np.ndarray:
    """From a word's class counts to those of the blocks it visits.

    Of two words of equal length only one visits the other: the step is the one whose first change is
    upwards. A longer word visits the shorter ones.
    """
    steps = []
    for up, down in combinations(range(CLASSES), 2):
        step = np.zeros(CLASSES, np.int64)
        step[up], step[down] = 1, -1
        steps.append(step)
    return np.array(steps + [-np.eye(CLASSES, dtype=np.int64)[k] for k in range(CLASSES)])


def _near(living: pa.Table, visitors: pa.Table, within: bool) -> pa.RecordBatch:
    """Pairs of a block's words and visitors (or of its own words, if ``within``) that are one edit apart.

    The words of a block have one length, and visitors have that length or one more.
    """
    a, b = living.column("word").combine_chunks(), visitors.column("word").combine_chunks()
    x, y = _counts(a, COLUMNS), _counts(b, COLUMNS)
    x_half, y_half = (x * x).sum(axis=1) / -2, (y * y).sum(axis=1) / -2
    # With two more columns, a product is minus half the squared distance. Such numbers are exact here.
    exact = np.float32 if min(x_half.min(), y_half.min()) > -(1 << 21) else np.float64
    x = np.column_stack([x, x_half, np.ones(len(x))]).astype(exact)
    y = np.column_stack([y, np.ones(len(y)), y_half]).astype(exact)
    spelled, (codes, lengths) = _codes(a)[0].reshape(len(x), -1), _codes(b)
    ends = np.cumsum(lengths)
    step = max(1, PRODUCTS // len(x))
    products = np.empty((min(step, len(y)), len(x)), exact)
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for low in range(0, len(same), step):
            some = same[low : low + step]
            column, row = np.nonzero(np.matmul(y[some], x.T, out=products[: len(some)]) >= -1)
            if within:
                column, row = column[some[column] > row], row[some[column] > row]
            there = codes[ends[some][:, None] - length + np.arange(length)]
            good = _one_edit(spelled[row], there[column])
            rows.append(row[good])
            columns.append(some[column[good]])
    row, column = np.concatenate(rows), np.concatenate(columns)
    words = pa.concat_arrays([a.take(pa.array(row)), b.take(pa.array(column))])
    near = pa.concat_arrays([b.take(pa.array(column)), a.take(pa.array(row))])
    n_near = np.concatenate([visitors.column("n").to_numpy()[column], living.column("n").to_numpy()[row]])
    return pa.RecordBatch.from_arrays([words, near, pa.array(n_near, pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one edit apart, both ways.

    ``words`` has different words in ``word`` and their counts in ``n``.
    """
    folder = run_folder(words.sparkSession, "spelling")
    steps = _steps()

    def placed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _counts(batch.column("word"), CLASSES)
            row, step = np.nonzero((own[:, None, :] + steps >= 0).all(axis=2))
            cells = np.concatenate([own, own[row] + steps[step]])
            names = pa.array(np.ascontiguousarray(cells.astype(">u4")).view(f"S{4 * CLASSES}").ravel().tolist(), pa.binary())
            visits = np.repeat([False, True], [len(own), len(row)])
            picked = batch.take(pa.array(np.concatenate([np.arange(len(own)), row])))
            yield pa.RecordBatch.from_arrays([names, pa.array(visits), *picked.columns], ["cell", "visits", "word", "n"])

    words.select("word", F.col("n").cast("bigint")).mapInArrow(placed, "cell binary, visits boolean, word string, n bigint").write.parquet(folder)
    places = words.sparkSession.read.parquet(folder)
    # Blocks of more than BLOCK words are split, and their words visit the other parts as well.
    large = places.where("not visits").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    home = F.pmod(F.xxhash64("word"), parts)
    lives = F.struct(home.alias("part"), F.lit(0).alias("role"))
    among = F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda p: F.struct(p.alias("part"), F.lit(1).alias("role")))
    later = F.filter(among, lambda s: s.part > home)
    dealt = places.join(large, "cell", "left").select("cell", "word", "n", F.explode(F.when(F.col("visits"), among).otherwise(F.concat(F.array(lives), later))).alias("place"))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.select("cell", "place.*", "word", "n").repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "role")

    def met(batches):
        at, living = None, []
        for batch in batches:
            cell, part, role = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "part", "role"))
            changes = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1]) | (role[1:] != role[:-1])) + 1
            for low, high in zip([0, *changes], [*changes, len(cell)], strict=True):
                if high == low:
                    continue
                if at != (cell[low], part[low]):
                    at, living = (cell[low], part[low]), []
                some = pa.Table.from_batches([batch.slice(low, high - low)])
                if role[low] == 0:
                    # The block's own words may come in several batches.
                    yield _near(some, some, True)
                    for before in living:
                        yield _near(before, some, False)
                    living.append(some)
                else:
                    for own in living:
                        yield _near(own, some, False)

    return dealt.mapInArrow(met, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """Every word with the more frequent word that it seems to be a variant of.

    ``words`` has ``word`` and ``n``; other columns are ignored, and so are rows without a word or a
    count. Repeated words count together. Returns ``word``, ``n``, ``n_near`` (words one edit apart),
    ``form`` (the most frequent of these if it is at least ``ratio`` times as frequent as the word, else
    null; ties go to the first by code points), ``form_n`` and ``root`` (where following forms ends).
    """
    spark = words.sparkSession
    folder = run_folder(spark, "variants")
    words = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    good = -F.col("best.less") >= F.col("n") * ratio
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("best.near")).alias("form"), F.when(good, -F.col("best.less")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")

    # Forms get ever more frequent, so chains end; each turn halves what is left of them.
    links, turn = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        path = f"{folder}/{turn}"
        links.write.parquet(path)
        links, turn = spark.read.parquet(path), turn + 1
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            break
        links = further.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
