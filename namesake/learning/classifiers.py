"""Logistic regression models for name matching and company category prediction."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    sha2,
    when,
)

from namesake.functions.names import canonicalize_name, token_set
from namesake.learning.features import PAIR_FEATURES, with_pair_features
from namesake.operators.registry import CATEGORY, in_category
from namesake.plans.joins import balanced_join
from namesake.plans.layout import repartition_across_cores
from namesake.plans.staging import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Floating-point sums across partitions vary slightly between runs, so round for reproducibility.
_PROBABILITY_DECIMALS = 6
_ROC_BINS = 1_000
_NUM_WORD_FEATURES = 2**15


@dataclass(frozen=True)
class ClassificationMetrics:
    """Metrics comparing predicted probabilities with true labels. Undefined metrics are None."""

    n_rows: int
    area_under_roc: float | None
    accuracy: float | None


class MatchModel:
    """Predicts the probability that two names refer to the same company, using only the names."""

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def train(cls, labels: DataFrame, path: str) -> MatchModel:
        """Train on the non-null labels and save the model to `path`, which must not exist yet.

        Duplicate labels are aggregated into sample weights before features are computed.
        """
        grouped_labels = labels.dropna(subset="is_match").groupBy(
            "source_name", "registry_name", col("is_match").alias("label")
        )
        _fit_and_save(
            repartition_across_cores(
                grouped_labels.count(), "source_name", "registry_name"
            ),
            _vectorize_pairs,
            path,
        )
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> MatchModel:
        return cls(LogisticRegressionModel.load(path))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `probability` to each (`source_name`, `registry_name`) pair. Names may be null."""
        return self._model.transform(_vectorize_pairs(pairs)).select(
            *pairs.columns, _positive_class_probability()
        )


def rank_for_review(queue: DataFrame, model: MatchModel) -> DataFrame:
    """Rank a review queue for active learning, with the most informative pairs first.

    The queue must also have `source_key` and `n_records` columns. `priority` is `uncertainty` (the
    prediction's entropy in bits) times the logarithm of the number of affected records. Names that
    share a key need only one review, so only the most frequent one (`is_lead`) gets a nonzero
    priority, based on the total record count for that key.
    """
    scored = materialize(model.score(repartition_across_cores(queue, "source_name")))
    key_stats = scored.groupBy("source_key").agg(
        expr("min_by(source_name, struct(-n_records, source_name)) AS lead_name"),
        expr("sum(n_records) AS at_stake"),
    )
    class_probabilities = col("probability"), 1 - col("probability")
    entropy = sum(when(p > 0, -p * log2(p)).otherwise(0.0) for p in class_probabilities)
    return (
        balanced_join(scored, key_stats, "source_key")
        .withColumns(
            {"uncertainty": entropy, "is_lead": expr("source_name = lead_name")}
        )
        .selectExpr(
            *scored.drop("source_key").columns,
            "uncertainty",
            "is_lead",
            "IF(is_lead, uncertainty * log2(1 + at_stake), 0) AS priority",
        )
        .orderBy(desc("priority"), desc("uncertainty"), "source_name")
    )


def predict_categories(clean_rows: DataFrame, category: str = CATEGORY) -> DataFrame:
    """Predict the `probability` that a company belongs to the category from its name tokens.

    Returns the companies that never had a type (`subset` is `unlabelled`) and a 25% holdout of the
    rest (`held_out`). The holdout is excluded from training and used to log evaluation metrics.
    """
    subset = (
        when(~col("has_type"), "unlabelled")
        .when(sha2("company", 256) < "4", "held_out")
        .otherwise("training")
    )
    companies = materialize(
        clean_rows.groupBy("company")
        .agg(
            expr("count_if(company_type != '') > 0 AS has_type"),
            (count_if(in_category(category)) > 0).alias("label"),
        )
        .select("company", subset.alias("subset"), "label")
    ).dropna(subset="company")
    training = companies.filter("subset = 'training'").withColumn("count", lit(1))
    path = new_scratch_path(clean_rows.sparkSession, "category_model")
    _fit_and_save(training, _vectorize_words, path)
    model = LogisticRegressionModel.load(path)
    inference_rows = _vectorize_words(companies.filter("subset != 'training'"))
    scored = model.transform(inference_rows).select(
        *companies.columns, _positive_class_probability()
    )
    metrics = evaluate_predictions(scored.filter("subset = 'held_out'"), "label")
    log.info("Category model on held-out names: %s", metrics)
    return scored.drop("label")


def evaluate_predictions(scored: DataFrame, label_col: str) -> ClassificationMetrics:
    """Evaluate `probability` against a boolean label column using a fixed-size histogram."""
    bins = (
        scored.dropna(subset=label_col)
        .groupBy(floor(col("probability") * _ROC_BINS))
        .agg(count_if(label_col), count_if(~col(label_col)))
        .collect()
    )
    positives = negatives = concordant_pairs = correct = 0
    for bin_index, n_true, n_false in sorted(bins):
        concordant_pairs += n_true * (negatives + n_false / 2)
        correct += n_true if bin_index >= _ROC_BINS / 2 else n_false
        positives += n_true
        negatives += n_false
    n_rows = positives + negatives
    return ClassificationMetrics(
        n_rows,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        accuracy=correct / n_rows if n_rows else None,
    )


def _fit_and_save(
    examples: DataFrame, vectorize: Callable[[DataFrame], DataFrame], path: str
) -> None:
    """Fit a model on rows with a boolean `label` and a `count` weight, and save it to `path`.

    Reload the saved model for scoring: a freshly fitted model references its SparkSession, which
    cannot be serialized into tasks.
    """
    # Add one low-weight, featureless example per class so the fit is defined if a class is absent.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label", "0.01D AS count"
    )
    vectors = vectorize(examples.unionByName(prior, allowMissingColumns=True))
    training = materialize(
        vectors.selectExpr("features", "double(label) AS label", "count")
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, maxIter=50, tol=1e-4
    )
    estimator.fit(training).save(path)


def _vectorize_pairs(pairs: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(PAIR_FEATURES), outputCol="features")
    return assembler.transform(with_pair_features(pairs))


def _vectorize_words(companies: DataFrame) -> DataFrame:
    tokens = coalesce(token_set(canonicalize_name("company")), array())
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_WORD_FEATURES
    )
    return hashing_tf.transform(companies.withColumn("words", tokens))


def _positive_class_probability() -> Column:
    probability = vector_to_array(col("probability"))[1]
    return F.round(probability, _PROBABILITY_DECIMALS).alias("probability")
