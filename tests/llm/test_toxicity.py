"""Tests for toxicity scoring on held-out documents and synthetic word interactions."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from namesake.llm.factorization import FactorizationMachine
from namesake.llm.queries import toxicity_scores
from namesake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    is_held_out,
    prose,
    write_corpus,
)
from tests.support.compare import assert_same_rows, frame, read_table_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# XOR pattern: toxicity depends on the word pair, so no single word predicts the label.
PHRASES = {
    "vermin zorbians": 1,
    "vermin aphids": 0,
    "praise zorbians": 0,
    "praise aphids": 1,
}


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    x = rng.random(6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    feature_pairs = itertools.combinations(range(6), 2)
    interaction_term = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in feature_pairs
    )
    (actual,) = FactorizationMachine(np.array([0.5]), weights, factors).probabilities(
        x[None]
    )
    assert actual == pytest.approx(
        1 / (1 + np.exp(-(0.5 + weights @ x + interaction_term)))
    )


@pytest.mark.parametrize("n_factors, accuracy", [(8, (0.98, 1)), (0, (0, 0.8))])
def test_learns_interactions_that_linear_model_misses(spark, n_factors, accuracy):
    phrases = [*PHRASES] * 150
    texts = [
        f"{prose(n, 10)} {phrase} {prose(-n, 10)}" for n, phrase in enumerate(phrases)
    ]
    labels = [PHRASES[phrase] for phrase in phrases]
    train_labels_df = frame(spark, enumerate(labels[:400]), LABELS_SCHEMA)
    model = train_toxicity_model(
        documents(spark, enumerate(texts)), train_labels_df, n_factors=n_factors
    )
    is_correct = (model.scores(pa.array(texts[400:])) >= 0.5) == labels[400:]
    assert accuracy[0] <= is_correct.mean() <= accuracy[1]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = toxicity_scores(spark, medium_dir).collect()
    held_out_results = [
        (r.predicted, labels[r.doc_id])
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for predicted, toxic in held_out_results if toxic]) >= 0.8
    assert (
        np.mean([predicted for predicted, toxic in held_out_results if not toxic])
        <= 0.02
    )

    docs = [tuple(row.values()) for row in read_table_rows(medium_dir, "documents")]
    mislabeled_rows = [(n, None, toxic ^ is_held_out(n)) for n, toxic in labels.items()]
    data_dir = write_corpus(tmp_path, documents=docs[::-1], labels=mislabeled_rows)
    assert_same_rows(toxicity_scores(spark, data_dir), predictions)


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(1, 1), (2, None), (None, 1), (4, 0), (7, 0), (7, 1), (99, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, awkward_docs, labels):
    model = train_toxicity_model(awkward_docs, frame(spark, labels, LABELS_SCHEMA))
    predictions = score_toxicity(awkward_docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert dict(predictions)[1] == dict(predictions)[2]
    if len(labels) < 2:
        assert (
            len({row.score for row in predictions}) == 1 and predictions[0].score < 0.5
        )
