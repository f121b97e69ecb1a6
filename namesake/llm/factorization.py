"""A factorization machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a latent factor vector. Pairwise interaction weights are dot
products of these vectors, so the model generalizes to feature pairs not seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from namesake.llm.training import Adam

NUM_FACTORS = 8

_FACTOR_PENALTY = 5.0
_STEPS, _RATE = 150, 0.1


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Pairwise interactions take linear time."""
        return self._forward(features, features**2)[0]

    def _forward(
        self, features: np.ndarray, features_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = features @ self.factors
        interactions = (
            (factor_sums**2).sum(axis=1) - features_sq @ (self.factors**2).sum(axis=1)
        ) / 2
        logits = (self.bias + features @ self.weights + interactions).astype(float)
        return 1 / (1 + np.exp(-logits.clip(-500, 500))), factor_sums

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        l2_penalties: np.ndarray,
        n_factors: int = NUM_FACTORS,
    ) -> FactorizationMachine:
        """Minimize the weighted logistic loss, applying `l2_penalties` to the linear weights.

        With zero factors this reduces to logistic regression. A class with no training examples
        gets a small nonzero probability.
        """
        dtype = features.dtype
        prior_odds = (sample_weights @ labels + 0.5) / (
            sample_weights @ (1 - labels) + 1.5
        )
        model = cls(
            np.log([prior_odds]).astype(dtype),
            np.zeros(features.shape[1], dtype),
            np.random.default_rng(0)
            .normal(0, 0.02, (features.shape[1], n_factors))
            .astype(dtype),
        )
        if len(set(labels)) < 2:
            return model
        features_sq = features**2
        optimizer = Adam([model.bias, model.weights, model.factors], _RATE)
        for _ in range(_STEPS):
            probs, factor_sums = model._forward(features, features_sq)
            errors = ((probs - labels) * sample_weights).astype(dtype)
            optimizer.step(
                errors.sum(keepdims=True),
                errors @ features + l2_penalties * model.weights,
                features.T @ (factor_sums * errors[:, None])
                + (_FACTOR_PENALTY - errors @ features_sq)[:, None] * model.factors,
            )
        return model
