"""Tests for the toxicity classifier. All texts and insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.toxicity import TrainingConfig, fit_toxicity, score_documents
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import to_multiset
from tests.support.shop import make_df

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def generate_toxic_text(rng, insults):
    return " ".join(f"{generate_text(rng, 25)} {rng.choice(insults)}" for _ in range(3))


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 80) if n % 4 else generate_toxic_text(rng, INSULTS))
        for n in range(100, 500)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (-2, 0),
    ]
    return documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, TrainingConfig(examples_per_label=200))


def test_flags_unseen_toxic_texts_and_misspellings_without_false_positives(model):
    rng = Random(2)
    for insults in (INSULTS, ["Blockhed,", "nincompooop!", "scoundrell"]):
        assert (
            model.probabilities(
                pa.array([generate_toxic_text(rng, insults) for _ in range(50)])
            ).min()
            >= 0.7
        )
    assert (
        model.probabilities(pa.array([generate_text(rng, n) for n in range(200)])).max()
        < 0.5
    )


def test_model_is_independent_of_partitioning(examples, model):
    retrained = fit_toxicity(
        examples[0].repartition(5), examples[1], TrainingConfig(examples_per_label=200)
    )
    assert np.array_equal(retrained.subwords, model.subwords) and np.allclose(
        retrained.vectors, model.vectors
    )


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    text_with_toxic_suffix = generate_text(Random(3), 50_000) + " blockhead" * 3_000
    rows = [*make_edge_case_rows(), (99, text_with_toxic_suffix)]
    scored = score_documents(documents(spark, rows), model).collect()
    assert all(0 <= score <= 1 for _, score in scored)
    assert to_multiset((n, score >= 0.7) for n, score in scored) == to_multiset(
        (n, n == 99) for n, _ in rows
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (2, 1)]], ids=["no labels", "one label"]
)
def test_scores_default_to_one_half_when_a_class_is_missing(spark, marks):
    docs_df = documents(spark, make_edge_case_rows()[:6])
    scored_df = score_documents(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
    assert [score for _, score in scored_df.collect()] == [0.5] * 6
