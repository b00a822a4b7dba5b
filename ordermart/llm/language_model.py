"""Train a log-bilinear language model on the corpus and score documents with it.

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text token. Spark
counts all tokens. The most frequent form the network's vocabulary. The rest map to a single rare
token, whose probability is divided by smoothed count, with one count reserved for unseen tokens.

Training runs one epoch in a few rounds of model averaging. In each round, every task trains a copy
of the same model on its partition of that round's texts, and the deltas are averaged on the
executors. Only the model and the most frequent tokens' counts are broadcast, both bounded by
``LanguageModelConfig``. The remaining counts stay in a table and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.log_bilinear import ContrastiveTrainer, LogBilinear
from ordermart.llm.tasks import Batches, Columns, rows_to_columns, map_batches
from ordermart.llm.texts import (
    dictionary_encode,
    select_id_and_text,
    offsets_to_segment_ids,
    lookup_indices,
    split_words,
    split_text_batches,
)
from ordermart.operators.frames import skew_aware_join
from ordermart.sources.scratch import materialize

# Words are never empty, so the end-of-text token cannot collide with one.
END = ""

_RARE_TOKEN_ID = 0
_COUNT_BATCH_BYTES = 16 * 2**20
_BINS_PER_DOUBLING = 16
_BLOCK_ROWS = 64
_NUM_BUCKETS = 1024


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters."""

    vocabulary: int = 30_000
    """Maximum vocabulary size of the network."""
    common_tokens: int = 250_000
    """Number of tokens whose counts are broadcast. Affects performance only, not scores."""
    classes: int = 96
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 2
    batch_size: int = 2_048
    learning_rate: float = 0.1
    averaged_after: tuple[float, ...] = (0.125,)
    """Fractions of the texts after which task models are averaged, besides the final average."""
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dimensions % 2 or not 1 <= self.vocabulary <= self.common_tokens:
            raise ValueError(
                "Need even dimensions, and 1 <= vocabulary <= common_tokens."
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens by descending count, with totals over all tokens."""

    tokens: pa.Array
    counts: np.ndarray
    vocabulary: int
    total: int
    distinct: int

    @property
    def rare_mass(self) -> int:
        """Total smoothed count of out-of-vocabulary tokens, including one for unseen tokens."""
        vocab_mass = int(self.counts[: self.vocabulary].sum()) + self.vocabulary
        return self.total + self.distinct + 1 - vocab_mass


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with a materialized table of every ``token`` and its ``count``."""

    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear


def fit_language_model(
    documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on all texts. Null texts are treated as empty, and rows are not deduplicated.

    With empty input, every token is unseen and has probability 1. Token counts are deterministic
    across clusters; the network weights depend slightly on how the input is partitioned.
    """
    texts = select_id_and_text(documents)
    counts = map_batches(
        texts.select("text"), _count_tokens, "token string, count long"
    )
    counts = materialize(
        counts.groupBy("token").agg(F.sum("count").alias("count")), "counts"
    )
    lexicon = _build_lexicon(counts, config)

    smoothed = np.append(lexicon.rare_mass, lexicon.counts[: lexicon.vocabulary] + 1)
    shape = config.classes, config.context, config.dimensions
    model = LanguageModel(
        counts, lexicon, LogBilinear.untrained(smoothed, *shape, config.seed)
    )
    split_key = (
        F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(_NUM_BUCKETS))
        / _NUM_BUCKETS
    )
    for step, (low, high) in enumerate(pairwise([0, *config.averaged_after, 1])):
        network = _train_epoch(
            texts.filter((split_key >= low) & (split_key < high)), model, config, step
        )
        model = replace(model, network=network)
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per document.

    Both scores are log10 probabilities of the full text: ``unigram_score`` from add-one smoothed
    counts and ``score`` from the model. ``n_known`` counts the tokens seen in training. A null or
    empty text has only the end-of-text token. Results are deduplicated by id and text, and null ids
    are preserved. Other columns are dropped, and empty input gives an empty result.
    """
    lexicon = model.lexicon
    broadcast = documents.sparkSession.sparkContext.broadcast((lexicon, model.network))

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], batch["key"], *_score_texts(
                batch["text"], *broadcast.value
            )

    texts = select_id_and_text(documents).withColumn("key", F.xxhash64("text"))
    schema = """doc_id long, key long, n_tokens long, network double, vocabulary_logs double,
        rare_logs double, n_rare long, uncommon array<string>"""
    partial_scores = materialize(map_batches(texts, score_partition, schema), "scores")

    uncommon = partial_scores.select(
        "doc_id", "key", F.explode("uncommon").alias("token")
    )
    matched = skew_aware_join(uncommon, model.counts, "token").selectExpr(
        "doc_id", "key", "1L AS n_known", "log10(count + 1) AS rare_logs"
    )
    base = partial_scores.selectExpr(
        "* EXCEPT (uncommon)", "n_tokens - size(uncommon) AS n_known"
    )
    n_copies = F.count("n_tokens")
    grouped = base.unionByName(matched, allowMissingColumns=True).groupBy(
        "doc_id", "key"
    )
    totals = grouped.agg(
        *(
            F.max(name).alias(name)
            for name in ("n_tokens", "network", "vocabulary_logs", "n_rare")
        ),
        (F.sum("n_known") / n_copies).cast("long").alias("n_known"),
        (F.sum("rare_logs") / n_copies).alias("rare_logs"),
    )
    log_mass = log10(lexicon.total + lexicon.distinct + 1)
    log_rare_mass = log10(lexicon.rare_mass)
    unigram_score = (
        F.col("vocabulary_logs") + F.col("rare_logs") - F.col("n_tokens") * log_mass
    )
    score = F.col("network") + F.col("rare_logs") - F.col("n_rare") * log_rare_mass
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        unigram_score.alias("unigram_score"),
        score.alias("score"),
    )


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in order, with ``END`` after each text."""

    distinct: pa.Array
    token: np.ndarray
    text: np.ndarray
    """Per occurrence, ``token`` indexes into ``distinct`` and ``text`` indexes into the batch."""

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        words, offsets = split_words(pc.ascii_lower(texts))
        distinct, token_ids = dictionary_encode(words.cast(pa.string()))
        token_ids = np.insert(token_ids, offsets[1:], len(distinct))
        text_ids = offsets_to_segment_ids(offsets + np.arange(len(offsets)))
        return cls(pa.concat_arrays([distinct, pa.array([END])]), token_ids, text_ids)

    def ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index in ``vocabulary`` of each token occurrence, or -1 if it is missing."""
        return lookup_indices(self.distinct, vocabulary)[self.token]

    def examples(
        self, ranks: np.ndarray, network: LogBilinear
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context window, left-padded within its text, and its target id."""
        bos_id = len(network.frequencies)
        width = network.context
        targets = np.where(ranks + 1 < bos_id, ranks + 1, _RARE_TOKEN_ID)
        starts = np.arange(len(targets)) + width * self.text
        padded = np.full(starts[-1] + width + 1, bos_id, np.int32)
        padded[starts + width] = targets
        return (
            np.stack([padded[starts + offset] for offset in range(width)], axis=1),
            targets,
        )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        tokens = _TokenBatch.of(batch["text"])
        yield tokens.distinct, np.bincount(tokens.token)


def _build_lexicon(counts: DataFrame, config: LanguageModelConfig) -> Lexicon:
    """Collect the top tokens, pruning the long tail with a histogram to avoid sorting it."""
    bin_id = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    histogram = (
        counts.groupBy(bin_id)
        .agg(F.min("count"), F.count("*"), F.sum("count"))
        .collect()
    )
    min_count = n_distinct = total = 0
    for _, bin_min, n_tokens, n_occurrences in sorted(histogram, reverse=True):
        min_count = bin_min if n_distinct < config.common_tokens else min_count
        n_distinct = n_distinct + n_tokens
        total = total + n_occurrences
    ranked = counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "token"
    )
    top_tokens = ranked.limit(config.common_tokens).toArrow()
    columns = top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy()
    return Lexicon(*columns, min(config.vocabulary, n_distinct), total, n_distinct)


def _train_epoch(
    texts: DataFrame, model: LanguageModel, config: LanguageModelConfig, step: int
) -> LogBilinear:
    """Train for one pass over ``texts`` and average the task models, weighted by token count."""
    vocabulary = model.lexicon.tokens.take(np.arange(model.lexicon.vocabulary))
    broadcast = texts.sparkSession.sparkContext.broadcast((vocabulary, model.network))
    schema = "first_row long, tokens long, change binary"

    def train_partition(batches: Batches) -> Iterator[Columns]:
        vocabulary, network = broadcast.value
        seed = [config.seed, step, TaskContext.get().partitionId()]
        hyperparams = config.noise_samples, config.batch_size, config.learning_rate
        trainer = ContrastiveTrainer(network, *hyperparams, seed)
        n_seen = 0
        for batch in split_text_batches(batches):
            tokens = _TokenBatch.of(batch["text"])
            trainer.learn(*tokens.examples(tokens.ranks(vocabulary), network))
            n_seen += len(tokens.token)
        if n_seen:
            delta = (trainer.model.parameters - network.parameters) * n_seen
            starts = range(0, len(delta), _BLOCK_ROWS)
            blocks = [delta[start : start + _BLOCK_ROWS].tobytes() for start in starts]
            yield starts, [n_seen] * len(starts), blocks

    deltas = map_batches(texts.select("text"), train_partition, schema).repartition(
        "first_row"
    )
    parameters = model.network.parameters.copy()
    for start, n_tokens, delta in map_batches(
        deltas, _sum_weight_deltas, schema
    ).collect():
        mean_delta = (
            np.frombuffer(delta, np.float32).reshape(-1, config.dimensions) / n_tokens
        )
        parameters[start : start + len(mean_delta)] += mean_delta
    broadcast.unpersist()
    return model.network.with_parameters(parameters)


def _sum_weight_deltas(batches: Batches) -> Iterator[Columns]:
    """Sum weight deltas per block incrementally, holding at most one model in memory."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for start, n_tokens, delta_bytes in zip(*batch.columns, strict=True):
            count, total = totals.get(start.as_py(), (0, 0.0))
            delta = np.frombuffer(delta_bytes.as_py(), np.float32).astype(float)
            totals[start.as_py()] = count + n_tokens.as_py(), total + delta
    yield rows_to_columns(
        (start, count, total.astype(np.float32).tobytes())
        for start, (count, total) in totals.items()
    )


def _score_texts(texts: pa.Array, lexicon: Lexicon, network: LogBilinear) -> Columns:
    """Return each text's partial scores and its tokens missing from the broadcast lexicon."""
    tokens = _TokenBatch.of(texts)
    ranks = tokens.ranks(lexicon.tokens)
    contexts, targets = tokens.examples(ranks, network)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)[ranks]
    is_rare = targets == _RARE_TOKEN_ID
    is_uncommon = ranks < 0
    offsets = np.searchsorted(tokens.text[is_uncommon], np.arange(len(texts) + 1))
    return (
        np.bincount(tokens.text),
        np.bincount(tokens.text, network.log_probabilities(contexts, targets))
        / np.log(10),
        np.bincount(tokens.text, log_counts * ~is_rare),
        np.bincount(tokens.text, log_counts * is_rare),
        np.bincount(tokens.text[is_rare], minlength=len(texts)),
        pa.ListArray.from_arrays(
            offsets, tokens.distinct.take(tokens.token[is_uncommon])
        ),
    )
