"""The corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks some of
them as ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``. Tokenizer files are found in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import caps, exact_dedup, licenses, mixing, near_duplicates, neighbours, packing, sharding, token_counts, token_files, toxicity
from turnstile.llm.tokens import vocabulary_path
from turnstile.session import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
TOKEN_LIMIT = 512
# Sources are mixed by the root of their size: large ones shrink, small ones are repeated.
MIXING_POWER = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has never seen the held-out third of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels), out_col="score")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token files and returns what reading them back gives."""
    target = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), vocabulary_path(WORD_TOKENIZER), 2, target)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, piece by piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary_path(WORD_TOKENIZER), 1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over equal shards."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, SHARDS, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled corpus whose sources are mixed by the root of their size."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs, MIXING_POWER))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a short context holds."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_path(BYTE_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of identical texts that it belongs to."""
    found = exact_dedup.duplicate_groups(_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return caps.near_copies(_table(spark, folder, "embeddings"))
