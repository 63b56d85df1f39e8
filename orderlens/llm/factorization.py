"""A second-order factorization machine (Rendle, 2010) for sparse rows and a binary label."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderlens.llm.ragged import Ragged


class SparseRows(NamedTuple):
    """A CSR-style matrix: each row's feature indices, and their values in the same flat order."""

    features: Ragged
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        values = self.features.with_values(self.values).take(indices).values
        return SparseRows(self.features.take(indices), values)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for mini-batch proximal AdaGrad. Penalties are relative to the summed log loss."""

    rank: int = 4
    steps: int = 600
    batch_rows: int = 512
    learning_rate: float = 0.5
    weight_penalty: float = 0.5
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model of log-odds as `bias` plus linear terms plus factorized pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and, per entry, the factor sum of its row's other entries."""
        feature_idx = rows.features.values
        row_idx = rows.features.rows
        num_rows = len(rows.features)
        scaled_factors = self.factors[:, feature_idx] * rows.values
        other_sums = np.empty_like(scaled_factors)
        for factor, entries in enumerate(scaled_factors):
            other_sums[factor] = (
                np.bincount(row_idx, entries, num_rows)[row_idx] - entries
            )
        contributions = (
            self.weights[feature_idx] * rows.values
            + (scaled_factors * other_sums).sum(axis=0) / 2
        )
        logits = self.bias + np.bincount(row_idx, contributions, num_rows)
        return (1 + np.tanh(logits / 2)) / 2, other_sums

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss for the bias, weights and factors."""
        probabilities, other_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        entry_grads = errors[rows.features.rows] * rows.values
        feature_idx = rows.features.values
        factor_grads = [
            np.bincount(feature_idx, entry_grads * sums, len(self.weights))
            for sums in other_sums
        ]
        weight_grads = np.bincount(feature_idx, entry_grads, len(self.weights))
        return (
            errors.sum(keepdims=True),
            weight_grads,
            np.reshape(factor_grads, self.factors.shape),
        )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    settings: TrainingSettings = TrainingSettings(),
) -> FactorizationMachine:
    """Fit the model on in-memory rows. With no rows, it falls back to a prior probability of 0.2.

    L1 regularization on the weights and group lasso on each feature's factors shrink uninformative
    features to exactly zero, so the many terms that correlate with a label by chance add nothing
    to a long text's score.
    """
    rng = np.random.default_rng(settings.seed)
    model = FactorizationMachine(
        bias=np.log([(labels.sum() + 0.25) / (len(labels) - labels.sum() + 1)]),
        weights=np.zeros(num_features),
        factors=rng.normal(0, 0.05, (settings.rank, num_features)),
    )
    params = model.bias[None], model.weights[None], model.factors
    penalties = 0, settings.weight_penalty, settings.factor_penalty
    squared_grad_sums = [np.full(param.shape[1], 1e-6) for param in params]
    for _ in range(settings.steps if len(labels) else 0):
        batch = rng.choice(
            len(labels), min(settings.batch_rows, len(labels)), replace=False
        )
        gradients = model.gradients(rows.take(batch), labels[batch])
        for param, gradient, squared_grad_sum, penalty in zip(
            params, gradients, squared_grad_sums, penalties
        ):
            squared_grad_sum += (np.atleast_2d(gradient) ** 2).sum(axis=0)
            step_sizes = settings.learning_rate / np.sqrt(squared_grad_sum)
            param -= step_sizes * gradient
            norms = np.maximum(np.linalg.norm(param, axis=0), 1e-12)
            param *= np.maximum(1 - step_sizes * penalty / len(labels) / norms, 0)
    return model
