"""A bag-of-subwords toxicity classifier, based on Joulin et al. and Bojanowski et al. (2017).

A word's embedding is the sum of its whole-word and character n-gram embeddings, so an unseen
misspelling still shares most of them. A text's embedding is the mean over all its words, and a
linear softmax layer converts it to a probability. Both are trained jointly.

Spark selects the subword vocabulary and converts a bounded sample of labelled texts into sparse
features. Only those features are collected to the driver for training. Scoring is a single pass
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.llm.tasks import Batches, Columns, map_batches, prepare_workers
from ordermart.llm.texts import (
    slice_by_weight,
    sizes_to_offsets,
    dictionary_encode,
    select_id_and_text,
    offsets_to_segment_ids,
    lookup_indices,
    ranges,
    split_words,
    split_text_batches,
    sanitize_text,
)
from ordermart.operators.frames import union_all
from ordermart.sources.scratch import materialize

NGRAM_SIZES = range(3, 7)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN\p{So}]+|[^\pL\pM\pN\p{So}]+$"
_SCORE_BATCH_BYTES = 2**21
_COUNT_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier."""

    examples_per_label: int = 5_000
    """Maximum number of rows per class (toxic and clean), sampled by hash."""
    subwords: int = 4_096
    """Maximum vocabulary size. Out-of-vocabulary subwords are treated as zero vectors."""
    min_evidence: float = 15.0
    min_odds_ratio: float = 4.0
    """Minimum G statistic and odds ratio (toward either label) for a subword to be selected."""
    dimensions: int = 16
    neutral_words: int = 64
    """Zero-vector words added to every average, so one word cannot dominate a very short text."""
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 0.0003
    seed: int = 42


class SubwordBags(NamedTuple):
    """A sparse (COO) text-by-subword matrix; multiplying it by the embeddings averages them."""

    texts: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Subword hashes, their embeddings, and the softmax layer over the clean and toxic classes."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    neutral_words: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = _WordBatch.of(texts)
        word_ids, subword_ids = words.known_subwords(self.subwords)
        # Averaging and the linear layer commute, so average the two logits instead of embeddings.
        word_logits = np.zeros((len(words.distinct), 2))
        np.add.at(word_logits, word_ids, (self.vectors @ self.weights)[subword_ids])
        sums = [
            np.bincount(words.text, logits[words.word], len(texts))
            for logits in word_logits.T
        ]
        mean_logits = (
            np.stack(sums, axis=1) / (words.counts + self.neutral_words)[:, None]
        )
        return _softmax(mean_logits + self.biases)[:, 1]

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Score a column of whole texts. Nulls count as empty and are scored by the biases only."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in slice_by_weight(
                pc.binary_length(texts).to_numpy(), _SCORE_BATCH_BYTES
            ):
                scores[row_slice] = broadcast_model.value.probabilities(
                    texts[row_slice]
                )
            pa.default_memory_pool().release_unused()
            return pa.array(scores)

        return F.arrow_udf(toxicity, "double")(sanitize_text(text_column))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Features come from the text only. Null labels and labels with no matching document are ignored,
    and a document with conflicting labels counts as toxic. Texts are deduplicated, and both classes
    are weighted equally. If either class is missing, every text scores 0.5.
    """
    sample = materialize(_sample_training_data(documents, labels, config), "labelled")
    num_clean, num_toxic = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    vocabulary = _select_informative_subwords(sample, num_clean, num_toxic, config)
    parameters = _fit_parameters(
        *_collect_bags(sample, vocabulary, config), len(vocabulary), config
    )
    return ToxicityModel(vocabulary, *parameters, config.neutral_words)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


class _WordBatch(NamedTuple):
    """A batch of words: lowercased, stripped of outer punctuation, wrapped in ``<`` and ``>``."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    """For each occurrence, ``word`` indexes into ``distinct`` and ``text`` into the input texts."""
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordBatch:
        tokens, offsets = split_words(texts)
        tokens, token_ids = dictionary_encode(tokens)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens), _EDGE_PUNCTUATION_PATTERN, ""
        ).cast(pa.string())
        distinct, word_ids = dictionary_encode(
            pc.binary_join_element_wise("<", normalized, ">", "")
        )
        return cls(
            distinct,
            word_ids[token_ids],
            offsets_to_segment_ids(offsets),
            np.diff(offsets),
        )

    def hashed_subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and 64-bit hashes for whole words, then for each n-gram size."""
        words = self.distinct.to_numpy(False)
        word_hashes = np.fromiter(
            (xxh64_intdigest(word.encode()) for word in words), np.uint64
        )
        yield np.arange(len(words)), word_hashes.view(np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_ids = offsets_to_segment_ids(
            sizes_to_offsets(pc.utf8_length(self.distinct).to_numpy())
        )
        hashes = code_points.astype(np.uint64) + _HASH_BASE
        for size in range(2, NGRAM_SIZES.stop):
            hashes = hashes[:-1] * _HASH_BASE + code_points[size - 1 :]
            if size in NGRAM_SIZES:
                within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
                yield word_ids[size - 1 :][within_word], hashes[within_word].view(
                    np.int64
                )

    def known_subwords(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and vocabulary index of every subword found in ``vocabulary``."""
        matches = []
        for word_ids, hashes in self.hashed_subwords():
            indices = lookup_indices(hashes, vocabulary)
            matches.append(np.stack([word_ids[indices >= 0], indices[indices >= 0]]))
        return tuple(np.concatenate(matches, axis=1))

    def tally(self, word_ids: np.ndarray, subword_ids: np.ndarray) -> SubwordBags:
        """Count subword occurrences per text, given the subwords of each distinct word."""
        sizes = np.bincount(word_ids, minlength=len(self.distinct))
        indices = ranges(sizes_to_offsets(sizes)[self.word], sizes[self.word])
        pairs = (
            np.repeat(self.text, sizes[self.word]) << 32
            | subword_ids[np.argsort(word_ids)][indices]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return SubwordBags(pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    texts = select_id_and_text(documents)
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_labels = union_all(
        doc_labels.filter(F.col("label") == label)
        .orderBy(sample_key)
        .limit(config.examples_per_label)
        for label in (0, 1)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled.groupBy("text").agg(F.max("label").alias("label"))


def _select_informative_subwords(
    sample: DataFrame, num_clean: int, num_toxic: int, config: TrainingConfig
) -> np.ndarray:
    """Return hashes of the subwords most associated with the label, ranked by G statistic."""

    def count_document_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
            words = _WordBatch.of(batch["text"])
            labels = batch["label"].to_numpy()
            for word_ids, hashes in words.hashed_subwords():
                distinct, subword_ids = dictionary_encode(pa.array(hashes))
                bags = words.tally(word_ids, subword_ids)
                bins = 2 * bags.subwords + labels[bags.texts]
                yield distinct, *np.bincount(bins, minlength=2 * len(distinct)).reshape(
                    -1, 2
                ).T

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    def log_odds(name: str, total: int) -> Column:
        return F.log((F.col(name) + 0.5) / (total - F.col(name) + 0.5))

    if not (num_clean and num_toxic):
        return np.empty(0, np.int64)
    counts = map_batches(
        sample, count_document_frequencies, "subword long, clean long, toxic long"
    )
    counts = counts.groupBy("subword").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic"))
    )
    pooled_rate = (F.col("clean") + F.col("toxic")) / (num_clean + num_toxic)
    g_statistic = sum(
        g_term(F.col(name), total * pooled_rate)
        + g_term(total - F.col(name), total * (1 - pooled_rate))
        for name, total in (("clean", num_clean), ("toxic", num_toxic))
    )
    odds_ratio = F.exp(
        F.abs(log_odds("toxic", num_toxic) - log_odds("clean", num_clean))
    )
    meets_odds_ratio = odds_ratio >= config.min_odds_ratio
    candidates = counts.filter(meets_odds_ratio).select(
        "subword", g_statistic.alias("evidence")
    )
    candidates = candidates.filter(F.col("evidence") >= config.min_evidence)
    top_subwords = candidates.orderBy(F.desc("evidence"), "subword").limit(
        config.subwords
    )
    return np.array([row.subword for row in top_subwords.collect()], np.int64)


def _collect_bags(
    sample: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> tuple[SubwordBags, np.ndarray]:
    """Collect the sample's subword bags and labels in an order independent of partitioning."""

    def to_bags(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, _SCORE_BATCH_BYTES):
            words = _WordBatch.of(batch["text"])
            text_ids, subword_ids, counts = words.tally(
                *words.known_subwords(vocabulary)
            )
            frequencies = counts / (words.counts[text_ids] + config.neutral_words)
            offsets = np.searchsorted(text_ids, np.arange(batch.num_rows + 1))
            columns = subword_ids.astype(np.int32), frequencies.astype(np.float32)
            list_columns = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            yield batch["key"], batch["label"], *list_columns

    schema = "key long, label int, subwords array<int>, shares array<float>"
    keyed = sample.withColumn("key", F.xxhash64("text"))
    table = map_batches(keyed, to_bags, schema).toArrow().sort_by("key")
    row_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.list_value_length(table["subwords"]).to_numpy())
    )
    flat_columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("subwords", "shares")
    )
    return SubwordBags(row_ids, *flat_columns), table["label"].to_numpy()


def _fit_parameters(
    bags: SubwordBags, labels: np.ndarray, vocab_size: int, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit embeddings, weights and biases by minimizing cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(config.seed)
    parameters = embeddings, weights, biases = [
        np.zeros((vocab_size, config.dimensions)),
        rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)),
        np.zeros(2),
    ]
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return parameters
    # Scale the features so that one occurrence in a short text has a value of about 1.
    scale = config.neutral_words
    features = bags.shares * scale
    sample_weights = (0.5 / class_counts[labels])[:, None]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        logits = _sparse_dense_matmul(
            bags.texts, bags.subwords, features, embeddings @ weights, len(labels)
        )
        errors = (_softmax(logits + biases) - np.eye(2)[labels]) * sample_weights
        subword_errors = _sparse_dense_matmul(
            bags.subwords, bags.texts, features, errors, vocab_size
        )
        gradients = [
            subword_errors @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ subword_errors + config.weight_decay * weights,
            errors.sum(axis=0),
        ]
        learning_rate = config.learning_rate * min(1, 2 - 2 * (step - 1) / config.steps)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            parameter -= learning_rate * exp_avg / (1 - 0.9**step) / denominator
    return [embeddings * scale, weights, biases]


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse (COO) matrix by a dense matrix with few columns."""
    return np.stack(
        [np.bincount(rows, values * vector[columns], num_rows) for vector in dense.T],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
