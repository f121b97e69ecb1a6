"""Shared training utilities for small classifiers: bounded sampling and softmax regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

_HASH_RANGE = 2**52


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*cols), lit(_HASH_RANGE)) / _HASH_RANGE


def balanced_sample(
    df: DataFrame,
    label_col: str,
    class_counts: Mapping[Any, int],
    random_value: Column,
    max_rows: int,
) -> DataFrame:
    """Sample at most `max_rows` rows, balanced across classes as far as their sizes allow.

    `class_counts` maps each label to sample to its row count, and `random_value` is a per-row
    `deterministic_uniform` value. Most rows are filtered out map-side, so the input to the final
    sort does not grow with `df`.
    """
    if not class_counts:
        return df.limit(0)
    count_map = map_from_arrays(
        lit(list(class_counts)), lit(list(class_counts.values()))
    )
    rank_in_class = random_value * try_element_at(count_map, col(label_col))
    return (
        df.filter(rank_in_class < max_rows)
        .orderBy(rank_in_class, label_col)
        .limit(max_rows)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with label smoothing of 1 / (n + 2) for n examples.

    Without smoothing, calibrating on perfectly classified examples would drive confidence to 1.
    """
    log_probs = np.log(softmax(logits.astype(np.float64)) + 1e-300)
    smoothing = 1 / (len(labels) + 2)
    return -(
        (1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
        + smoothing * log_probs.mean()
    )


class Adam:
    """Adam optimizer with per-parameter adaptive step sizes. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression with an L2 `penalty` and return its weights and biases.

    `targets` holds each row's weight for each class, so labels may be soft or weighted.
    """
    targets = (targets / targets.sum()).astype(features.dtype)
    weights = np.zeros((features.shape[1], targets.shape[1]), features.dtype)
    biases = np.zeros(targets.shape[1], features.dtype)
    optimizer = Adam([weights, biases], rate=0.2)
    for _ in range(steps):
        errors = (
            softmax(features @ weights + biases) * targets.sum(axis=1, keepdims=True)
            - targets
        )
        optimizer.step(features.T @ errors + penalty * weights, errors.sum(axis=0))
    return weights, biases
