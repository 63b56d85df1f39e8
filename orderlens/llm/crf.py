"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderlens.llm.ragged import concat_ranges
from orderlens.operators.descent import minimize


class PackedSequences:
    """Sequences packed in time-major order, with the longest sequence first at each time step.

    The sequences active at a step are a prefix of those active at the previous step, so one array
    operation advances them all without padding.
    """

    def __init__(self, lengths: np.ndarray):
        starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        offsets = np.concatenate([[0], np.cumsum(batch_sizes)]).tolist()
        sequence_indices = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        self.tokens = starts[sequence_indices] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(offsets, pairwise(offsets[1:]))
        ]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with weights `emissions[feature, state]` and `transitions[state, next state]`.

    Tokens are passed as one array of feature indices per template, with sequences concatenated.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def _scores(
        self, features: list[np.ndarray], packed: PackedSequences
    ) -> np.ndarray:
        scores = np.zeros(
            (len(packed.tokens), len(self.transitions)), self.emissions.dtype
        )
        for feature_indices in features:
            scores += self.emissions.take(feature_indices, axis=0)
        return np.array(scores.take(packed.tokens, axis=0).T, float, order="C")

    def viterbi(self, features: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return each token's state on its sequence's best path. Ties go to the lower state."""
        packed = PackedSequences(lengths)
        scores = self._scores(features, packed)
        for prev, curr in packed.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = scores.argmax(axis=0)
        for prev, curr in reversed(packed.moves):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        states = np.empty_like(path)
        states[packed.tokens] = path
        return states

    def loss(
        self, features: list[np.ndarray], packed: PackedSequences, states: np.ndarray
    ) -> tuple[float, ChainCrf]:
        """Compute the negative log-likelihood of `states` and its gradient by forward-backward."""
        scores = self._scores(features, packed)
        one_hot = np.eye(len(self.transitions))[:, states]
        one_hot = one_hot[:, packed.tokens]
        exp_transitions = np.exp(self.transitions)
        max_scores = scores.max(axis=0)
        exp_scores = np.exp(scores - max_scores)
        norms = exp_scores.sum(axis=0)
        forward = exp_scores / norms
        backward = np.ones_like(exp_scores)
        for prev, curr in packed.moves:
            unnormalized = exp_transitions.T @ forward[:, prev] * exp_scores[:, curr]
            norms[curr] = unnormalized.sum(axis=0)
            forward[:, curr] = unnormalized / norms[curr]
        expected = np.zeros_like(exp_transitions)
        observed = np.zeros_like(exp_transitions)
        for prev, curr in reversed(packed.moves):
            weighted_backward = backward[:, curr] * exp_scores[:, curr] / norms[curr]
            backward[:, prev] = exp_transitions @ weighted_backward
            expected += exp_transitions * (forward[:, prev] @ weighted_backward.T)
            observed += one_hot[:, prev] @ one_hot[:, curr].T

        errors = np.empty_like(scores)
        errors[:, packed.tokens] = forward * backward - one_hot
        indices = np.concatenate(features)
        n_features = len(self.emissions)
        emission_grads = [
            np.bincount(indices, np.tile(error, len(features)), n_features)
            for error in errors
        ]
        path_score = (scores * one_hot).sum() + (observed * self.transitions).sum()
        loss = (np.log(norms) + max_scores).sum() - path_score
        return loss, ChainCrf(np.transpose(emission_grads), expected - observed)


def fit_crf(
    features: list[np.ndarray],
    lengths: np.ndarray,
    states: np.ndarray,
    n_features: int,
    n_states: int,
    l2_penalty: float = 0.1,
    tolerance: float = 1e-4,
) -> ChainCrf:
    """Fit a CRF by maximizing the log-likelihood of `states` minus `l2_penalty / 2 * ||w||^2`."""
    packed = PackedSequences(lengths)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainCrf(*np.split(weights.reshape(-1, n_states), [n_features]))
        loss, model_grad = model.loss(features, packed, states)
        gradient = np.concatenate(
            [model_grad.emissions, model_grad.transitions]
        ).ravel()
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            gradient + l2_penalty * weights,
        )

    weights = minimize(
        objective, np.zeros((n_features + n_states) * n_states), tolerance
    )
    return ChainCrf(
        *np.split(weights.reshape(-1, n_states).astype(np.float32), [n_features])
    )
