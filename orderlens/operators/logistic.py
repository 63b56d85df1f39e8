"""L2-regularised logistic regression for multiple folds and high-cardinality categorical features.

Each model minimises its rows' log losses plus half the squared weights, excluding the intercept.

Data scans dominate the cost of a fit, so each pass computes curvature as well as the gradient: one
grouped aggregation returns a few sums per one-hot slot. These cover the whole Hessian except the
blocks between different categorical features, and precondition quasi-Newton steps that approximate
those blocks. No slot-by-slot matrix is built, so driver work is linear in the number of weights.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant, fill_null
from orderlens.operators.descent import (
    HISTORY_SIZE,
    ConvergenceError,
    quasi_newton_step,
)
from orderlens.session import cached

# The final step is still applied, so the remaining error is several times below this tolerance.
_STEP_TOLERANCE = 1e-6
# Longer steps are left out of the quasi-Newton history: the curvature changes too much over them.
_HISTORY_STEP_THRESHOLD = 0.1


@dataclass(frozen=True)
class Design:
    """The columns of a preprocessed table, excluding `fold`. Null features and slots count as 0."""

    label: str
    numeric: Sequence[str]
    slots: Sequence[str] = ()


@dataclass(frozen=True)
class Coefficients:
    """A fitted model's intercept, numeric feature weights and one-hot slot weights."""

    intercept: float
    numeric: tuple[float, ...]
    slots: tuple[float, ...] = ()

    @classmethod
    def from_vector(cls, vector: np.ndarray, design: Design) -> Coefficients:
        """Unpack a parameter vector laid out as intercept, numeric weights, slot weights."""
        intercept, *weights = vector.tolist()
        num_numeric = len(design.numeric)
        return cls(
            intercept, tuple(weights[:num_numeric]), tuple(weights[num_numeric:])
        )


def _with_margin(
    df: DataFrame, design: Design, models: Sequence[Coefficients | None]
) -> DataFrame:
    dense_weights = [model and [model.intercept, *model.numeric] for model in models]
    sparse_weights = [model and model.slots for model in models]
    weight_cols = {
        "_dense": F.get(constant(dense_weights, "array<array<double>>"), "fold"),
        "_sparse": F.get(constant(sparse_weights, "array<array<double>>"), "fold"),
    }
    terms = [
        "_dense[0]",
        *(
            f"_dense[{i}] * coalesce(`{name}`, 0D)"
            for i, name in enumerate(design.numeric, 1)
        ),
        *(f"coalesce(_sparse[`{name}`], 0D)" for name in design.slots),
    ]
    return (
        df.withColumns(weight_cols)
        .withColumn("_margin", F.expr(" + ".join(terms)))
        .drop(*weight_cols)
    )


def with_probability(
    df: DataFrame,
    design: Design,
    models: Sequence[Coefficients | None],
    output_col: str,
) -> DataFrame:
    """Add the probability predicted by the model of each row's `fold`, or null if it has none."""
    probability = F.expr("1 / (1 + exp(-_margin))")
    return (
        _with_margin(df, design, models)
        .withColumn(output_col, probability)
        .drop("_margin")
    )


def fit_logistic(
    train_df: DataFrame,
    design: Design,
    slot_counts: Sequence[int],
    max_iterations: int,
    balanced: bool = True,
) -> list[Coefficients | None]:
    """Fit a model with `slot_counts[fold]` slots per fold. A fold missing a class gets None.

    If `balanced`, a row's loss is weighted by rows / (2 * rows of its class). Raises
    `ConvergenceError` if a fit needs more than `max_iterations` passes.
    """
    with cached(
        train_df.select("fold", design.label, *design.numeric, *design.slots)
    ) as cached_df:
        class_weights = _class_weights(cached_df, design.label, balanced)
        weights_by_fold = [class_weights.get(fold) for fold in range(len(slot_counts))]
        weight = F.get(
            F.get(constant(weights_by_fold, "array<array<double>>"), "fold"),
            design.label,
        )
        weighted_df = cached_df.withColumn("_weight", weight).dropna(subset="_weight")
        trainable_slot_counts = {fold: slot_counts[fold] for fold in class_weights}
        return _build_fold_models(
            _minimize_loss(weighted_df, design, trainable_slot_counts, max_iterations),
            design,
            len(slot_counts),
        )


def _class_weights(
    df: DataFrame, label_col: str, balanced: bool
) -> dict[int, list[float]]:
    """Return the weights of labels 0 and 1 for each fold that contains both classes."""
    return {
        fold: [
            total / (2 * size) if balanced else 1.0
            for size in (total - positives, positives)
        ]
        for fold, total, positives in df.groupBy("fold")
        .agg(F.count("*"), F.sum(label_col))
        .collect()
        if 0 < positives < total
    }


def _build_fold_models(
    params_by_fold: Mapping[int, np.ndarray], design: Design, num_folds: int
) -> list[Coefficients | None]:
    return [
        (
            Coefficients.from_vector(params_by_fold[fold], design)
            if fold in params_by_fold
            else None
        )
        for fold in range(num_folds)
    ]


@dataclass(frozen=True)
class _SlotSums:
    """One fold's loss, gradient and Hessian sums, by categorical feature and slot (-1 for none).

    Every feature's sums cover all rows, so those of feature 0 add up to the totals.
    """

    dense: int
    features: np.ndarray
    slots: np.ndarray
    sums: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return self.sums[self.features == 0].sum(axis=0)

    def objective(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularised loss and its gradient."""
        gradient = np.r_[0, params[1:]]
        has_slot = self.slots >= 0
        gradient[: self.dense] += self.totals[1 : 1 + self.dense]
        gradient[self.dense + self.slots[has_slot]] += self.sums[has_slot, 1]
        return self.totals[0] + params[1:] @ params[1:] / 2, gradient

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Multiply `vector` by the inverse of the approximate Hessian.

        Categorical features are treated as independent given the numeric ones. Eliminating the
        dense block leaves a diagonal minus a low-rank matrix for each feature, which is inverted
        with the Woodbury identity.
        """
        num_dense = self.dense
        dense_hessian = np.empty((self.dense, self.dense))
        row_indices, col_indices = np.triu_indices(num_dense)
        dense_hessian[row_indices, col_indices] = dense_hessian[
            col_indices, row_indices
        ] = self.totals[1 + num_dense :]
        dense_hessian += np.diag(np.arange(num_dense) > 0)
        result = vector.copy()
        dense_solution = np.linalg.solve(dense_hessian, vector[:num_dense])
        for feature in np.unique(self.features[self.slots >= 0]):
            feature_mask = (self.features == feature) & (self.slots >= 0)
            param_indices = num_dense + self.slots[feature_mask]
            cross_block = self.sums[feature_mask, 1 + num_dense : 1 + 2 * num_dense]
            residual = vector[param_indices] - cross_block @ dense_solution
            scaled_block = cross_block / (cross_block[:, :1] + 1)
            correction = np.linalg.solve(
                dense_hessian - cross_block.T @ scaled_block, scaled_block.T @ residual
            )
            result[param_indices] = (
                residual / (cross_block[:, 0] + 1) + scaled_block @ correction
            )
            result[:num_dense] -= cross_block.T @ result[param_indices]
        result[:num_dense] = np.linalg.solve(dense_hessian, result[:num_dense])
        return result


class _OptimizerState:
    """One fold's optimiser state. A step that increases the objective is halved and retried."""

    def __init__(self, size: int) -> None:
        self.point = self.accepted = self.gradient = np.zeros(size)
        self.objective = np.inf
        self.history = deque(maxlen=HISTORY_SIZE)
        self.converged = False

    def advance(self, sums: _SlotSums) -> None:
        """Take a quasi-Newton step, or backtrack, using the sums at the current point."""
        objective, gradient = sums.objective(self.point)
        if objective > self.objective * (1 + 1e-10):
            self.point = (self.point + self.accepted) / 2
            return
        param_delta = self.point - self.accepted
        gradient_delta = gradient - self.gradient
        if (
            np.abs(param_delta).max() < _HISTORY_STEP_THRESHOLD
            and param_delta @ gradient_delta > 0
        ):
            self.history.append((param_delta, gradient_delta))
        step = quasi_newton_step(gradient, self.history, sums.solve)
        self.accepted, self.objective, self.gradient = self.point, objective, gradient
        self.point, self.converged = (
            self.point + step,
            np.abs(step).max() < _STEP_TOLERANCE,
        )


def _make_loss_aggregator(
    df: DataFrame, design: Design
) -> Callable[[Mapping], dict[int, _SlotSums]]:
    """Build a function that computes each fold's sums from its parameters in one scan of `df`.

    `_slope` and `_curve` are the first two derivatives of a row's loss with respect to its margin.
    Both are written in terms of `_tail`, exp(-|margin|), which cannot overflow.
    """
    label = f"`{design.label}`"
    dense_features = ["1D", *(f"coalesce(`{name}`, 0D)" for name in design.numeric)]
    terms = [
        f"_weight * (ln(1 + _tail) + greatest(_margin, 0D) - {label} * _margin)",
        *(f"_slope * {x}" for x in dense_features),
        *(
            f"_curve * {x} * {y}"
            for i, x in enumerate(dense_features)
            for y in dense_features[i:]
        ),
    ]
    agg_exprs = [
        F.expr(f"sum({term}) AS sum_{index}") for index, term in enumerate(terms)
    ]
    slots = F.array(*([fill_null(name, -1) for name in design.slots] or [F.lit(-1)]))
    exp_neg_abs_margin = F.expr("exp(-abs(_margin))")
    derived_cols = [
        F.expr(
            f"_weight * (if(_margin >= 0, 1D, _tail) / (1 + _tail) - {label}) AS _slope"
        ),
        F.expr("_weight * _tail / ((1 + _tail) * (1 + _tail)) AS _curve"),
        F.posexplode(slots).alias("_feature", "_slot"),
    ]

    def aggregate_loss(
        params_by_fold: Mapping[int, np.ndarray],
    ) -> dict[int, _SlotSums]:
        scored_df = _with_margin(
            df,
            design,
            _build_fold_models(params_by_fold, design, max(params_by_fold) + 1),
        )
        exploded_df = scored_df.withColumn("_tail", exp_neg_abs_margin).select(
            "*", *derived_cols
        )
        sums_table = (
            exploded_df.groupBy("fold", "_feature", "_slot").agg(*agg_exprs).toArrow()
        )
        fold_ids, feature_ids, slot_ids, *sum_columns = (
            column.to_numpy() for column in sums_table.columns
        )
        arrays = feature_ids, slot_ids, np.column_stack(sum_columns)
        return {
            fold: _SlotSums(
                len(dense_features), *(array[fold_ids == fold] for array in arrays)
            )
            for fold in params_by_fold
        }

    return aggregate_loss


def _minimize_loss(
    df: DataFrame, design: Design, slot_counts: Mapping[int, int], max_iterations: int
) -> dict[int, np.ndarray]:
    states = {
        fold: _OptimizerState(1 + len(design.numeric) + num_slots)
        for fold, num_slots in slot_counts.items()
    }
    aggregate_loss = _make_loss_aggregator(df, design)
    num_passes = 0
    while active_params := {
        fold: state.point for fold, state in states.items() if not state.converged
    }:
        if (num_passes := num_passes + 1) > max_iterations:
            raise ConvergenceError(
                f"Logistic regression needs more than {max_iterations} passes."
            )
        for fold, sums in aggregate_loss(active_params).items():
            states[fold].advance(sums)
    return {fold: state.point for fold, state in states.items()}
