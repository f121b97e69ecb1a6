"""Queries that evaluate matching against review labels or train models on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesake.inputs import Inputs
from namesake.learning import classifiers, evaluation
from namesake.learning.abbreviations import mine_abbreviations
from namesake.learning.linkage import link_unsupervised
from namesake.operators.keys import record_counts
from namesake.plans.joins import prefilter_by_key
from namesake.plans.layout import run_concurrently
from namesake.plans.staging import materialize, new_scratch_path, stage
from namesake.queries import TEST_SPLIT_START
from namesake.sources.tables import read_table

log = logging.getLogger(__name__)


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token overlap, edit distance and the blended score for every labelled pair."""
    return evaluation.with_pair_scores(_read_labels(spark, data_dir)).select(
        "label_id",
        "source_tokens",
        "registry_tokens",
        "shared_tokens",
        "jaccard",
        "distance",
        "edit_similarity",
        "score",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the fuzzy score at each acceptance threshold."""
    return evaluation.threshold_sweep(_read_labels(spark, data_dir))


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which matching stages produce false negatives and false positives."""
    return evaluation.blocking_recall(_read_labels(spark, data_dir))


def blend_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold for each fuzzy score weighting and report its test set F1."""
    return evaluation.tune_blend(_read_labels(spark, data_dir), TEST_SPLIT_START)


def abbreviation_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine abbreviations from confirmed pairs as candidates for new normalization rules."""
    return mine_abbreviations(read_table(spark, data_dir, "review_labels"))


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a match model using a time-based split; return test set probabilities."""
    labels = _read_labels(spark, data_dir)
    model_path = new_scratch_path(spark, "match_model")
    is_test = col("reviewed_at") >= TEST_SPLIT_START
    model = classifiers.MatchModel.train(labels.filter(~is_test), model_path)
    predictions = materialize(model.score(labels.filter(is_test)))
    log.info(
        "Match model on later verdicts: %s",
        classifiers.evaluate_predictions(predictions, "is_match"),
    )
    return predictions.selectExpr(
        "label_id", "probability", "probability >= 0.5 AS predicted"
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a company is property and casualty from its name alone."""
    return classifiers.predict_categories(Inputs(spark, data_dir).all_loads)


def linkage_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities for name pairs using unsupervised record linkage."""
    return link_unsupervised(read_table(spark, data_dir, "review_labels"))


def review_queue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the review queue for active learning, with the most informative pairs first."""
    inputs = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "match_model")
    best_matches, model = run_concurrently(
        spark,
        lambda: inputs.cascade.best(inputs.source, inputs.overrides),
        lambda: classifiers.MatchModel.train(inputs.table("review_labels"), model_path),
    )
    below_threshold = best_matches.filter(~inputs.cascade.is_accepted())
    queue = stage(
        below_threshold.select("source_name", "source_key", "registry_name", "score")
    )
    counts = record_counts(prefilter_by_key(inputs.records, queue, "source_name"))
    return classifiers.rank_for_review(queue.frame.join(counts, "source_name"), model)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).spread_table("review_labels")
