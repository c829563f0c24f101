"""A corpus as compressed files of token ids.

A folder holds three Parquet tables: ``frequencies`` (the one frequency table that every block is
encoded with), ``blocks`` (documents in order of their id, some million tokens to a block, encoded
with :mod:`turnstile.llm.rans`) and ``ids`` (the plain ids, from which the others are made again if
a job stops half way). Blocks are independent, so any number of tasks can decode them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm import rans
from turnstile.llm.frames import extended
from turnstile.llm.tokens import encoder, read_tokenizer

BLOCK_TOKENS = 1 << 20


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``: each text's token ids and then ``end_id``, as little-endian integers.

    The integers have 2 bytes if the tokenizer and ``end_id`` fit, else 4. Null texts count as empty.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches):
        made = encoder(content.value)
        end = np.array([end_id], made.dtype).tobytes()
        for batch in batches:
            ids = [made.ids(t.as_py()) + end for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, extended(docs.select(id_col), "ids binary"))


def _frequencies(ids: DataFrame, dtype: str) -> DataFrame:
    """How often each token occurs in all documents, as shares for the encoder."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen = np.bincount(np.frombuffer(value.as_py(), dtype))
                if len(seen) > len(total):
                    total = np.r_[total, np.zeros(len(seen) - len(total), np.int64)]
                total[: len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])

    return ids.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _table(rows) -> rans.FrequencyTable:
    frequency = np.zeros(max((r.token for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        frequency[row.token] = row.frequency
    return rans.FrequencyTable.of(frequency)


def _blocks(ordered: DataFrame, table, dtype: str, id_col: str) -> DataFrame:
    """Documents of sorted partitions, encoded in blocks."""
    names = ["part", "first_token", "n_tokens", "doc_ids", "doc_tokens", "payload"]

    def run(batches):
        part, done = TaskContext.get().partitionId(), 0
        docs: list = []
        parts: list[np.ndarray] = []
        held = 0

        def block(id_type):
            sizes = [len(p) for p in parts]
            columns = [[part], [done], [held], [docs], [sizes], [rans.encode(np.concatenate(parts), table.value)]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(key)
                parts.append(np.frombuffer(value.as_py(), dtype))
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    yield block(kind)
                    done, docs, parts, held = done + held, [], [], 0
        if docs:
            yield block(kind)

    key = ordered.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(run, f"part bigint, first_token bigint, n_tokens bigint, doc_ids array<{key}>, doc_tokens array<bigint>, payload binary")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the files to ``folder``, which must not exist yet.

    A null text is an empty one. Documents of equal or null id are all kept, nulls first. An empty
    table makes files without blocks.
    """
    spark = docs.sparkSession
    dtype = encoder(read_tokenizer(tokenizer_path)).dtype.str
    token_ids(docs, tokenizer_path, end_id, id_col, text_col).write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    # At most one row for each token of the vocabulary.
    counted = sorted((r.token, r.n) for r in _frequencies(ids, dtype).collect())
    shares = rans.scaled(np.array([n for _, n in counted]))
    rows = [(int(t), int(s)) for (t, _), s in zip(counted, shares, strict=True)]
    spark.createDataFrame(rows, "token bigint, frequency bigint").coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{folder}/frequencies").collect()))
    ordered = ids.repartitionByRange(id_col).sortWithinPartitions(id_col, "ids")
    _blocks(ordered, table, dtype, id_col).write.option("compression", "none").parquet(f"{folder}/blocks")


def _documents(batches: Iterator[pa.RecordBatch], table: rans.FrequencyTable, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, first, keys, sizes, payload = (batch.column(c)[row].as_py() for c in ("part", "first_token", "doc_ids", "doc_tokens", "payload"))
            ids = rans.decode(payload, table).astype("<u4").tobytes()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            columns = [
                pa.array([part] * len(keys), pa.int64()),
                pa.array(keys, id_type),
                pa.array(starts + first, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: ``doc_id``, ``start`` (tokens of all before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A damaged block is an error.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{folder}/frequencies").collect()))
    element = blocks.schema["doc_ids"].dataType.elementType

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        return _documents(batches, table.value, to_arrow_type(element))

    docs = blocks.mapInArrow(run, f"part bigint, doc_id {element.simpleString()}, start bigint, n_tokens bigint, ids binary")
    # One row for each partition of the writing job: few, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")
