"""A second-order factorization machine (Rendle, 2010) for sparse rows and labels from 0 to 1.

Every feature has a weight and a latent factor vector, and two features interact through the dot product of their
vectors. A row's pairwise interactions add up to half of (the squared sum minus the sum of squares), which takes time
linear in the number of features in the row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forecourt.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    sum_by_group,
)

_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
_INIT_SCALE = 0.02
# Without this, AdaGrad would take as large a step for a feature seen once as for one seen in every row.
_INITIAL_ACCUMULATOR = 1e-4


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format. `slots` holds the feature indices."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, a weight per feature, and `factors` of shape (rank, num_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def probabilities(model: FactorizationMachine, rows: SparseRows) -> np.ndarray:
    """Predict the probability of label 1 for each row."""
    return _forward(model, rows)[0]


def fit(
    rows: SparseRows, labels: np.ndarray, num_features: int, rank: int, epochs: int
) -> FactorizationMachine:
    """Minimize the logistic loss with mini-batch AdaGrad. Training is deterministic."""
    rng = np.random.default_rng(0)
    # Features absent from the training data stay at zero, so they do not affect predictions.
    is_observed = np.bincount(rows.slots, minlength=num_features) > 0
    parameters = np.vstack(
        [
            np.zeros(num_features),
            rng.normal(0, _INIT_SCALE, (rank, num_features)) * is_observed,
        ]
    ).astype(np.float32)
    squared_grad_sums = np.full_like(parameters, _INITIAL_ACCUMULATOR)
    prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = FactorizationMachine(float(prior_logit), parameters[0], parameters[1:])

    num_batches = -(-len(labels) // _BATCH_SIZE)
    for _ in range(max(epochs, _MIN_STEPS // num_batches) if num_batches else 0):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            active_features, grads = _gradient(
                model, rows.take(batch_indices), labels[batch_indices]
            )
            grads += _WEIGHT_DECAY * parameters[:, active_features]
            squared_grad_sums[:, active_features] += grads**2
            parameters[:, active_features] -= (
                _LEARNING_RATE * grads / np.sqrt(squared_grad_sums[:, active_features])
            )
    return model


def _forward(
    model: FactorizationMachine, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, the factors scaled by feature value, and the per-row sums of those factors."""
    scaled_factors = model.factors.take(rows.slots, axis=1) * rows.values
    factor_sums = np.array(
        [
            sum_by_group(dimension, rows.offsets, np.float64)
            for dimension in scaled_factors
        ]
    )
    per_feature_terms = model.weights[rows.slots] * rows.values - 0.5 * (
        scaled_factors**2
    ).sum(axis=0)
    logits = (
        model.bias
        + sum_by_group(per_feature_terms, rows.offsets, np.float64)
        + 0.5 * (factor_sums**2).sum(axis=0)
    )
    return 0.5 + 0.5 * np.tanh(logits / 2), scaled_factors, factor_sums


def _gradient(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the mean loss with respect to their weights and factors."""
    predictions, scaled_factors, factor_sums = _forward(model, rows)
    row_indices = offsets_to_group_ids(rows.offsets)
    weight_grads = ((predictions - labels) / len(labels))[row_indices] * rows.values
    active_features, inverse_indices = np.unique(rows.slots, return_inverse=True)
    grads = [
        weight_grads,
        *(weight_grads * (factor_sums[:, row_indices] - scaled_factors)),
    ]
    return active_features, np.array(
        [np.bincount(inverse_indices, grad) for grad in grads]
    )
