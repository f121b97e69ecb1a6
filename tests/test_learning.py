"""Tests for model quality on held-out labels."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from namesake import schemas
from namesake.inputs import Inputs
from namesake.learning.classifiers import (
    MatchModel,
    evaluate_predictions,
    predict_categories,
)
from namesake.queries import TEST_SPLIT_START, learning
from namesake.queries.cascade_sql import REVIEW_QUEUE
from namesake.queries.shared_sql import CLEAN_ROWS, IN_CATEGORY
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    frame,
    read_table_rows,
)
from tests.support.odd_tables import write_table


def area_under_roc(labels, probabilities) -> float:
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    return (np.sign(margins).mean() + 1) / 2


def test_match_model_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    reviews = read_table_rows(medium_dir, "review_labels")
    holdout = {
        row["label_id"]: row["is_match"]
        for row in reviews
        if row["reviewed_at"] >= TEST_SPLIT_START
    }
    scored = learning.match_classifier(spark, medium_dir).collect()
    assert sorted(row.label_id for row in scored) == sorted(holdout)
    assert all(0 <= p <= 1 and predicted == (p >= 0.5) for _, p, predicted in scored)

    labelled_rows = [
        (holdout[n], *rest) for n, *rest in scored if holdout[n] is not None
    ]
    labels, probabilities, predictions = zip(*labelled_rows)
    assert area_under_roc(labels, probabilities) >= 0.86
    assert np.equal(labels, predictions).mean() >= 0.82

    flipped_reviews = [
        (r["label_id"], r["source_name"], r["registry_name"], label, r["reviewed_at"])
        for r in reviews
        for label in [not r["is_match"] if r["label_id"] in holdout else r["is_match"]]
    ]
    write_table(tmp_path / "review_labels.parquet", "review_labels", flipped_reviews)
    assert_same_rows(learning.match_classifier(spark, str(tmp_path)), scored)


@pytest.mark.parametrize(
    "verdicts", [[], [True, True]], ids=["no_verdicts", "one_class"]
)
def test_match_model_handles_insufficient_training_data(spark, tmp_path, verdicts):
    labels_df = frame(
        spark, [(1, "Alder", "Alder Co", v) for v in verdicts], schemas.REVIEW_LABELS
    )
    model = MatchModel.train(labels_df, str(tmp_path / "model"))
    pairs_df = frame(
        spark, [(1, "Alder", "Birch"), (2, None, "")], schemas.REVIEW_LABELS
    )
    assert all(0 <= row.probability <= 1 for row in model.score(pairs_df).collect())


def test_category_model_is_accurate_on_holdout_without_label_leakage(spark, medium_dir):
    labels_sql = f"""
        SELECT company, bool_or({IN_CATEGORY}) FILTER (company_type != '')
        FROM ({CLEAN_ROWS}) WHERE company IS NOT NULL GROUP BY company"""
    labels = dict(connect_duckdb(medium_dir).sql(labels_sql).fetchall())
    expected = {
        name: "unlabelled" if label is None else "held_out"
        for name, label in labels.items()
        if label is None or sha256(name.encode()).hexdigest()[0] in "0123"
    }
    scored = learning.category_classifier(spark, medium_dir).collect()
    assert_same_rows([row[:2] for row in scored], expected.items())
    holdout = [(labels[name], p) for name, subset, p in scored if subset == "held_out"]
    assert area_under_roc(*zip(*holdout)) >= 0.8

    is_held_out = expr("sha2(company, 256) < '4' AND company_type != ''")
    relabelled_df = Inputs(spark, medium_dir).all_loads.withColumn(
        "company_type", when(is_held_out, "Life").otherwise(col("company_type"))
    )
    assert_same_rows(predict_categories(relabelled_df), scored)


def test_unsupervised_linkage_agrees_with_review_labels(spark, medium_dir, caplog):
    caplog.set_level("INFO", "namesake")
    reviews = [
        ((row["source_name"], row["registry_name"]), row["is_match"])
        for row in read_table_rows(medium_dir, "review_labels")
        if None not in (row["source_name"], row["registry_name"])
    ]
    scored = learning.linkage_unsupervised(spark, medium_dir).collect()
    pair_probs = {row[:2]: row.probability for row in scored}
    assert len(scored) == len(pair_probs) and pair_probs.keys() == {
        pair for pair, _ in reviews
    }

    labels, probabilities = zip(
        *((y, pair_probs[pair]) for pair, y in reviews if y is not None)
    )
    assert area_under_roc(labels, probabilities) >= 0.85
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.15)
    assert "match_share" in caplog.text


def test_review_ranking_covers_full_queue_and_prioritizes_uncertain_pairs(
    spark, small_dir
):
    ranked = learning.review_queue_ranking(spark, small_dir).collect()
    queue = connect_duckdb(small_dir).sql(REVIEW_QUEUE).fetchall()
    assert_same_rows([row[:3] for row in ranked], [row[:3] for row in queue])
    priorities = [row.priority for row in ranked]
    assert priorities == sorted(priorities, reverse=True)
    uncertainties = [0.5 - abs(row.probability - 0.5) for row in ranked if row.is_lead]
    assert np.mean(uncertainties[:10]) > 2 * np.mean(uncertainties[-10:])


def test_evaluate_predictions_computes_auc_and_accuracy(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.2, False), (0.7, None)]
    metrics = evaluate_predictions(
        frame(spark, rows, "probability double, answer boolean"), "answer"
    )
    assert (metrics.n_rows, metrics.area_under_roc, metrics.accuracy) == (
        4,
        0.875,
        0.75,
    )
