"""Tests for language model normalization, word order sensitivity and token counts."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from ordermart.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from ordermart.llm.log_bilinear import LogBilinear
from tests.llm.corpus import documents, make_edge_case_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_conditional_probabilities_sum_to_one():
    counts = 1000 // np.arange(1, 61)
    model = LogBilinear.untrained(counts, classes=7, context=2, dimensions=4, seed=1)
    contexts = np.tile([60, 5], (60, 1))
    word_ids = np.arange(60)
    assert np.exp(model.log_probabilities(contexts, word_ids)) == pytest.approx(
        counts / counts.sum(), 1e-5
    )
    model = model.with_parameters(
        np.random.default_rng(1).normal(size=model.parameters.shape)
    )
    assert np.exp(model.log_probabilities(contexts, word_ids)).sum() == pytest.approx(
        1, 1e-5
    )


def test_ordered_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = Random(1)

    def generate_ordered_words():
        start = rng.randrange(40)
        return [f"w{(start + n) % 40}" for n in range(100)]

    train_df = documents(
        spark, [(n, " ".join(generate_ordered_words())) for n in range(6000)]
    )
    model = fit_language_model(train_df.repartition(2))
    ordered = generate_ordered_words()
    rows = [(0, " ".join(ordered)), (1, " ".join(rng.sample(ordered, len(ordered))))]
    fluent, shuffled = sorted(score_documents(documents(spark, rows), model).collect())
    assert fluent.unigram_score == pytest.approx(shuffled.unigram_score)
    assert (
        fluent.score > fluent.unigram_score / 2
        and shuffled.score < shuffled.unigram_score
    )


def test_scores_match_reference_for_edge_cases_and_rare_tokens(spark):
    rows = make_edge_case_rows()
    config = LanguageModelConfig(vocabulary=20, common_tokens=50, classes=4)
    model = fit_language_model(documents(spark, rows[1::2]), config)
    counts = Counter(token for _, text in rows[1::2] for token in tokens(text))
    vocab = {
        token.encode(): n
        for n, token in enumerate(model.lexicon.tokens.to_pylist()[:20], 1)
    }
    oov_mass = 1 + sum(
        count + 1 for token, count in counts.items() if token not in vocab
    )

    scored = score_documents(documents(spark, rows), model).collect()
    assert len(scored) == len(set(rows))
    for row in scored:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        word_ids = np.array([21] * 3 + [vocab.get(token, 0) for token in doc_tokens])
        contexts = np.stack([word_ids[:-3], word_ids[1:-2], word_ids[2:-1]], axis=1)
        network_score = model.network.log_probabilities(
            contexts, word_ids[3:]
        ).sum() / np.log(10)
        oov_score = sum(
            log10((counts[token] + 1) / oov_mass)
            for token in doc_tokens
            if token not in vocab
        )
        total_mass = counts.total() + len(counts) + 1
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.unigram_score == pytest.approx(
            sum(log10((counts[t] + 1) / total_mass) for t in doc_tokens)
        )
        assert row.score == pytest.approx(network_score + oov_score, 1e-5)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    [scored] = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert tuple(scored) == (1, 3, 0, 0, 0)
