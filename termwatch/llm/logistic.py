"""Calibrated logistic regression on sparse features, for training sets small enough to fit in a single task."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NUM_HASH_BUCKETS = 1 << 18

# Each row's hashed features are scaled to this L2 norm, so long texts do not get more confident predictions.
_HASHED_FEATURES_NORM = 10.0
_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureMatrix:
    """Dense features (``numbers``) plus hashed features in CSR layout.

    The hashed feature indices of row ``i`` are ``slots[bounds[i]:bounds[i + 1]]``.
    """

    numbers: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_numbers(cls, dense: np.ndarray) -> FeatureMatrix:
        """Create a matrix with only dense features."""
        return cls(dense, np.zeros(0, np.intp), np.zeros(len(dense) + 1, np.intp))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``. The dense feature weights come first, followed by the hashed feature weights."""
        dense_weights, hashed_weights = np.split(weights, [self.numbers.shape[1]])
        sums = np.zeros(len(self.numbers))
        has_hashed_features = np.diff(self.bounds) > 0
        sums[has_hashed_features] = np.add.reduceat(
            hashed_weights.take(self.slots), self.bounds[:-1][has_hashed_features]
        )
        return self.numbers @ dense_weights + sums * self._slot_values()

    def transposed_times(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Compute ``X.T @ row_values`` as a vector of length ``num_features``."""
        entry_values = (row_values * self._slot_values()).repeat(np.diff(self.bounds))
        return np.append(
            row_values @ self.numbers,
            np.bincount(self.slots, entry_values, num_features - self.numbers.shape[1]),
        )

    def _slot_values(self) -> np.ndarray:
        return _HASHED_FEATURES_NORM / np.sqrt(np.diff(self.bounds).clip(1))


class LinearModel(NamedTuple):
    """Binary classifier whose log odds of label 1 are ``intercept`` plus the weighted features.

    ``prior`` is the log odds when no features are available.
    """

    prior: float
    intercept: float
    weights: Sequence[float]

    def log_odds(self, features: FeatureMatrix) -> np.ndarray:
        """Return the log odds for each row. A model without weights returns the intercept for every row."""
        return self.intercept + (
            features.times(self.weights)
            if len(self.weights)
            else np.zeros(len(features.numbers))
        )


def fit_calibrated(
    features: FeatureMatrix,
    labels: np.ndarray,
    is_holdout: np.ndarray,
    l2_penalty: float,
) -> LinearModel:
    """Fit on the training rows, then calibrate on the holdout rows with Platt scaling (Platt, 1999).

    The calibration targets are smoothed away from 0 and 1 so the fit stays finite on separable data. Calibration is
    skipped unless the holdout set contains both classes.
    """
    intercept, weights = _fit(features, labels, ~is_holdout, l2_penalty)
    num_neg, num_pos = np.bincount(labels[is_holdout], minlength=2)
    if not (num_neg and num_pos):
        num_neg, num_pos = np.bincount(labels[~is_holdout], minlength=2)
        return LinearModel(math.log((num_pos + 1) / (num_neg + 1)), intercept, weights)
    margins = FeatureMatrix.of_numbers(features.times(weights)[:, None] + intercept)
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    offset, (slope, *_) = _fit(margins, targets, is_holdout, _TOLERANCE)
    return LinearModel(
        math.log((num_pos + 1) / (num_neg + 1)),
        float(slope * intercept + offset),
        slope * weights,
    )


def _fit(
    features: FeatureMatrix,
    targets: np.ndarray,
    train_mask: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Minimise the mean log loss over ``train_mask`` plus ``l2_penalty / 2`` times the sum of squared weights.

    Dense features are standardised during fitting, and only non-empty hash buckets are optimised.
    """
    train_dense = features.numbers[train_mask]
    means = train_dense.mean(axis=0)
    scales = np.where(np.ptp(train_dense, axis=0) > 0, train_dense.std(axis=0), np.inf)
    is_active = np.bincount(features.slots, minlength=NUM_HASH_BUCKETS) > 0
    dense = np.column_stack(
        [np.ones(len(targets)), (features.numbers - means) / scales]
    )
    design_matrix = FeatureMatrix(
        dense, (is_active.cumsum() - 1)[features.slots], features.bounds
    )
    ridge = np.append(_TOLERANCE, np.ones(len(means) + is_active.sum())) * l2_penalty
    sample_weights = train_mask / train_mask.sum()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = design_matrix.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge @ weights**2 / 2
        )
        residuals = sample_weights * ((1 + np.tanh(margins / 2)) / 2 - targets)
        return (
            loss,
            design_matrix.transposed_times(residuals, len(weights)) + ridge * weights,
        )

    (intercept,), dense_weights, hashed_weights = np.split(
        _minimise_lbfgs(loss_and_gradient, len(ridge)), [1, 1 + len(means)]
    )
    weights = np.append(dense_weights / scales, np.zeros(NUM_HASH_BUCKETS))
    weights[len(means) :][is_active] = hashed_weights
    return float(intercept - weights[: len(means)] @ means), weights


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS (Nocedal, 1980) with a backtracking line search."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + _TOLERANCE * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
