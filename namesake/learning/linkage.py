"""Unsupervised record linkage using the mixture model of Fellegi and Sunter (1969).

Each pair is reduced to a pattern of agreement levels. Spark counts the patterns (at most 256,
regardless of the number of pairs), and expectation maximization (EM) runs on those counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from namesake.learning.features import with_pair_features
from namesake.plans.layout import repartition_across_cores
from namesake.plans.staging import materialize

log = logging.getLogger(__name__)

# A feature's agreement level is the number of thresholds it meets or exceeds.
LEVEL_THRESHOLDS = {
    "trigram_overlap": (0.4, 0.6, 0.8),
    "trigram_containment": (0.6, 0.8, 0.9),
    "edit_likeness": (0.5, 0.7, 0.9),
    "start_likeness": (0.5, 0.7, 0.9),
}
_N_LEVELS = 4
_PSEUDO_COUNT = 0.5
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and each feature's level probabilities for matches (m) and non-matches (u)."""

    match_share: float
    among_matches: dict[str, list[float]]
    among_others: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the match probability for rows with one agreement level column per feature."""
        odds = lit(self.match_share / (1 - self.match_share))
        for feature in LEVEL_THRESHOLDS:
            likelihood_ratios = np.divide(
                self.among_matches[feature], self.among_others[feature]
            )
            odds *= get(lit(likelihood_ratios.tolist()), col(feature))
        return 1 - 1 / (1 + odds)


def link_unsupervised(pairs: DataFrame) -> DataFrame:
    """Return each distinct non-null name pair with its `probability`, and log the fitted model."""
    name_cols = ["source_name", "registry_name"]
    distinct_pairs = repartition_across_cores(
        pairs.select(*name_cols).dropna(), *name_cols
    ).distinct()
    levels = materialize(with_agreement_levels(distinct_pairs))
    model = fit_linkage(levels)
    log.info("Fitted %s", model)
    return levels.select(*name_cols, model.probability().alias("probability"))


def with_agreement_levels(pairs: DataFrame) -> DataFrame:
    """Add one column per feature with its agreement level, from 0 to 3."""
    level_exprs = (
        " + ".join(f"int({feature} >= {threshold})" for threshold in thresholds)
        + f" AS {feature}"
        for feature, thresholds in LEVEL_THRESHOLDS.items()
    )
    return with_pair_features(pairs).selectExpr(*pairs.columns, *level_exprs)


def fit_linkage(levels: DataFrame) -> LinkageModel:
    """Fit the two-class mixture with EM, initialized so that higher agreement favors a match."""
    histogram = sorted(levels.groupBy(*LEVEL_THRESHOLDS).count().collect())
    table = np.array(histogram, dtype=np.int64).reshape(-1, len(LEVEL_THRESHOLDS) + 1)
    patterns, counts = table[:, :-1].T, table[:, -1]

    def estimate_level_probs(weights: np.ndarray) -> np.ndarray:
        totals = np.array(
            [np.bincount(row, weights, _N_LEVELS) for row in patterns], float
        )
        totals += _PSEUDO_COUNT
        return totals / totals.sum(axis=1, keepdims=True)

    def likelihood(level_probs: np.ndarray) -> np.ndarray:
        return np.take_along_axis(level_probs, patterns, axis=1).prod(axis=0)

    posterior = patterns.mean(axis=0) / (_N_LEVELS - 1)
    for _ in range(_MAX_ITERATIONS):
        prior = (posterior @ counts + _PSEUDO_COUNT) / (
            counts.sum() + 2 * _PSEUDO_COUNT
        )
        m_probs = estimate_level_probs(posterior * counts)
        u_probs = estimate_level_probs((1 - posterior) * counts)
        match_joint = prior * likelihood(m_probs)
        previous = posterior
        posterior = match_joint / (match_joint + (1 - prior) * likelihood(u_probs))
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return LinkageModel(
        float(prior),
        among_matches=dict(zip(LEVEL_THRESHOLDS, m_probs.tolist())),
        among_others=dict(zip(LEVEL_THRESHOLDS, u_probs.tolist())),
    )
