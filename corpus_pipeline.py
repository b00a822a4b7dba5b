"""Build training sequences from raw documents: toxicity filtering, deduplication and packing.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Filtering stages return a subset of their input rows with all columns unchanged, and every stage
returns an empty DataFrame for empty input. Null text is treated as empty; nulls in columns other
than ``doc_id`` and ``text`` do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm import exact_dedup, jobs, packing, simhash
from ordermart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring below the toxicity threshold, or all rows if there is no training data.

    Scores depend only on the text, so duplicate rows and null IDs get no special handling.
    """
    return docs.filter(
        jobs.train_toxicity_model(docs, sf_dir).score(spark) < jobs.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the longest, then the smallest ID.

    Returns at most one row per ID. Null IDs are dropped because packed pieces could not be
    traced back to them.
    """
    duplicates = exact_dedup.find_exact_duplicates(docs.dropna(subset="doc_id"))
    return _select_docs_by_id(docs, duplicates.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest ID in each connected component.

    Returns at most one row per ID and drops rows with a null ID.
    """
    components = simhash.find_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )
    return _select_docs_by_id(docs, components.filter("doc_id = component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the piece manifest.

    Empty text produces only the EOS token.
    """
    return jobs.build_piece_manifest(
        packing.pack_texts(docs, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LIMITS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_docs_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per selected ID, preferring the longest text."""
    # Nest the document columns in a struct to avoid name collisions with the helper columns.
    nested = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    sort_keys = F.length("row.text").desc(), F.xxhash64("row.text")
    window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    deduplicated = nested.withColumn("place", F.row_number().over(window)).filter(
        "place = 1"
    )
    return deduplicated.join(
        selected_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("row.*")
