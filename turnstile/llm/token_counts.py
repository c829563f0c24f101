"""Token counts of whole texts, with very long texts counted in parallel by overlapping chunks.

One huge text would keep a single task busy for hours. It is therefore cut into chunks that overlap,
each encoded by any task. The words at a chunk's edges may be cut wrongly, so neighbouring chunks are
spliced where both saw the same words begin: from such a place on, both encodings are the same. The
place must lie away from both chunk ends, and every later word that both chunks hold must begin alike
as well. Where an overlap has no such place, as in an endless word, the text is encoded again with
longer chunks and overlaps, at last as one chunk.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import extended
from turnstile.llm.tokens import encoder, read_tokenizer, tokenizer
from turnstile.session import run_folder

# Texts of more characters are counted in chunks of this length plus the overlap.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# Distance that a splice keeps from the ends of its chunks; longer than any special token.
MARGIN_CHARS = 48

_PLACES = "array<struct<at:bigint,token:bigint>>"


def _word_starts(encoding) -> list[tuple[int, int]]:
    """(character, token number) of each word's first token."""
    words, offsets = encoding.word_ids, encoding.offsets
    return [(offsets[i][0], i) for i in range(len(words)) if i == 0 or words[i] is None or words[i] != words[i - 1]]


def splice(left: list[tuple[int, int]], right: list[tuple[int, int]], low: int, high: int) -> tuple[int, int] | None:
    """Token numbers in the left and the right chunk of the first word from which both agree.

    ``left`` and ``right`` hold (character, token) of the words that begin in the overlap. Only those
    from ``low`` to ``high`` count, and at least two words must agree.
    """
    a = [x for x in left if low <= x[0] < high]
    b = [x for x in right if low <= x[0] < high]
    same = 0
    while same < min(len(a), len(b)) and a[-1 - same][0] == b[-1 - same][0]:
        same += 1
    return (a[-same][1], b[-same][1]) if same >= 2 else None


def _chunk_counts(texts: DataFrame, content, chunk: int, overlap: int) -> DataFrame:
    """Tokens of each chunk and the word starts in its first and last overlap, by ``_text`` and ``_chunk``."""

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("_text").to_pylist(), batch.column("_value"), strict=True):
                text = text.as_py()
                for number, low in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                    piece = [[key], [number], [low + chunk + overlap >= len(text)], [text[low : low + chunk + overlap]]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(piece, (pa.string(), pa.int64(), pa.bool_(), pa.string()), strict=True)], ["_text", "_chunk", "_last", "_piece"])

    def encode(batches):
        made = tokenizer(content.value)
        for batch in batches:
            for row in range(batch.num_rows):
                key, number, last, piece = (batch.column(c)[row].as_py() for c in ("_text", "_chunk", "_last", "_piece"))
                found = made.encode(piece, add_special_tokens=False)
                starts, begin = _word_starts(found), number * chunk
                head = [{"at": begin + at, "token": i} for at, i in starts if number and at < overlap]
                tail = [{"at": begin + at, "token": i} for at, i in starts if not last and at >= chunk]
                place = pa.list_(pa.struct([("at", pa.int64()), ("token", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key]), pa.array([number], pa.int64()), pa.array([len(found)], pa.int64()), pa.array([head], place), pa.array([tail], place)],
                    ["_text", "_chunk", "_tokens", "_head", "_tail"],
                )

    pieces = texts.mapInArrow(cut, "_text string, _chunk bigint, _last boolean, _piece string")
    # Dealt out anew, or the chunks of a huge text would all stay in the task that cut it.
    return pieces.repartition("_text", "_chunk").mapInArrow(encode, f"_text string, _chunk bigint, _tokens bigint, _head {_PLACES}, _tail {_PLACES}")


def _spliced(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For each chunk its tokens less those that its predecessor already holds; null where none fit."""

    def join(batches):
        for batch in batches:
            own = []
            for number, tokens, head, before, had in zip(*(batch.column(c).to_pylist() for c in ("_chunk", "_tokens", "_head", "_before", "_had")), strict=True):
                if number == 0:
                    own.append(tokens)
                    continue
                low = number * chunk
                left, right = ([(x["at"], x["token"]) for x in places or ()] for places in (before, head))
                place = splice(left, right, low + MARGIN_CHARS, low + overlap - MARGIN_CHARS)
                # Tokens of the right chunk from the splice on, less those the left one has there.
                own.append(None if place is None else (tokens - place[1]) - (had - place[0]))
            yield pa.RecordBatch.from_arrays([batch.column("_text"), pa.array(own, pa.int64())], ["_text", "_own"])

    chunks = chunks.dropDuplicates(["_text", "_chunk"])
    before = chunks.select("_text", (F.col("_chunk") + 1).alias("_chunk"), F.col("_tail").alias("_before"), F.col("_tokens").alias("_had"))
    both = chunks.drop("_tail").join(before, ["_text", "_chunk"], "left")
    return both.mapInArrow(join, "_text string, _own bigint")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, without added special tokens.

    A null text counts as empty and has no tokens. Repeated rows and null ids are kept as they are;
    other columns are not read. Long texts are told apart by their SHA-256, never by their id.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_value"))

    def count(batches):
        made = encoder(content.value)
        for batch in batches:
            texts = batch.column("_value").to_pylist()
            tokens = [len(made.ids(t)) // made.dtype.itemsize for t in texts]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    schema = extended(docs.select(id_col), "n_bytes bigint, n_tokens bigint")
    short = rows.where(F.length("_value") <= chunk).mapInArrow(count, schema)

    long = rows.where(F.length("_value") > chunk).withColumn("_text", F.sha2("_value", 256))
    folder = run_folder(spark, "token-counts")
    pending, parts, step = long.select("_text", "_value"), [], 0
    while True:
        path = f"{folder}/{step}"
        # Each chunk is spliced with the one before it; without a written copy all would be encoded twice.
        _chunk_counts(pending, content, chunk, overlap).write.parquet(f"{path}/chunks")
        _spliced(spark.read.parquet(f"{path}/chunks"), chunk, overlap).write.parquet(f"{path}/own")
        sums = spark.read.parquet(f"{path}/own").groupBy("_text").agg(
            F.sum("_own").alias("n_tokens"), F.max(F.col("_own").isNull()).alias("_open")
        )
        parts.append(sums.where(~F.col("_open")).drop("_open"))
        again = sums.where("_open").select("_text")
        if again.isEmpty():
            break
        pending = pending.join(again, "_text", "left_semi")
        chunk, overlap, step = chunk * 8, overlap * 32, step + 1
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    counted = long.select(id_col, F.octet_length("_value").cast("bigint").alias("n_bytes"), "_text").join(totals, "_text")
    return short.unionByName(counted.select(id_col, "n_bytes", "n_tokens"))
