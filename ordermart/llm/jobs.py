"""Jobs that run each corpus operator on a full table with production settings.

Results are reported as ids and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe,
    chat,
    exact_dedup,
    language_model,
    licenses,
    neighbours,
    packing,
    sharding,
    simhash,
    toxicity,
)

EOS_TOKEN_ID = 1
# Documents can be split at any token, so any gap over 0.5% of a sequence is filled.
SEQUENCE_LIMITS = packing.PackingLimits(
    tokens=2048, segments=256, loss_tokens=2048, max_gap=10
)
SHARD_COUNT = 8
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# The license report counts exact matches of these phrases separately from all other matches.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return a manifest of piece positions."""
    pieces = packing.pack_texts(
        read_table(spark, data_dir, "documents"), EOS_TOKEN_ID, SEQUENCE_LIMITS
    )
    return build_piece_manifest(pieces)


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_COUNT
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and both digests."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses; ``score`` is the best match's similarity."""

    def join_labels(col_name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{col_name}.label")), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match.edits / F.length(match.phrase)
    )
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), count=5
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace, and pick the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(
        documents, train_toxicity_model(documents, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_holdout_label().alias("held_out"), "score", predicted
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier on ``documents`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~_is_holdout_label()))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations for training, and report what can be parsed back from the output."""
    return chat.audit_conversations(chat.format_conversations(turns))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively by the Hamming distance of their SimHash values."""
    documents = read_table(spark, data_dir, "documents")
    grouped = simhash.find_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_holdout_label() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
