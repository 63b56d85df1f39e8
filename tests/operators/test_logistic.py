"""Tests for logistic regression convergence and per-fold preprocessing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import logistic, preprocessing
from orderlens.operators.descent import ConvergenceError
from orderlens.operators.preprocessing import Scaling
from orderlens.session import create_local_df
from tests import brute_force
from tests.support import collect_sorted_rows

DESIGN = logistic.Design("label", ["x", "y"], ["a", "b"])
SCHEMA = "fold int, label int, x double, y double, a int, b int"


def _make_classification_problem(
    seed: int, separable: bool = False
) -> tuple[list[tuple], np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=300)
    y = rng.standard_cauchy(size=300)
    a = rng.integers(0, 3, 300)
    b = rng.choice([3, 4, -1], 300)
    labels = (x + (0 if separable else (a == 1) + rng.logistic(size=300)) > 1).astype(
        int
    )
    indicators = [(a == slot) | (b == slot) for slot in range(5)]
    design_matrix = np.column_stack([np.ones(300), x, y, *indicators])
    optimal_weights = brute_force.fit_logistic_weights(design_matrix, labels)
    b_slots = [None if slot < 0 else slot for slot in b.tolist()]
    return (
        list(zip(labels.tolist(), x.tolist(), y.tolist(), a.tolist(), b_slots)),
        optimal_weights,
    )


def _coefficient_vector(model: logistic.Coefficients) -> list[float]:
    return [model.intercept, *model.numeric, *model.slots]


def test_fits_all_folds_at_once_and_skips_those_missing_a_class(spark):
    noisy_rows, noisy_weights = _make_classification_problem(1)
    separable_rows, separable_weights = _make_classification_problem(2, separable=True)
    folds = {0: noisy_rows, 1: [row for row in noisy_rows if row[0]], 3: separable_rows}
    rows = [(fold, *row) for fold, fold_rows in folds.items() for row in fold_rows]
    models = logistic.fit_logistic(
        create_local_df(spark, rows, SCHEMA), DESIGN, [5] * 4, 100
    )
    assert _coefficient_vector(models[0]) == pytest.approx(noisy_weights, abs=1e-6)
    assert _coefficient_vector(models[3]) == pytest.approx(separable_weights, abs=1e-6)
    assert models[1:3] == [None, None]


def test_raises_when_fit_does_not_converge(spark):
    df = create_local_df(
        spark, [(0, *row) for row in _make_classification_problem(1)[0]], SCHEMA
    )
    with pytest.raises(ConvergenceError):
        logistic.fit_logistic(df, DESIGN, [5], max_iterations=2)


def test_preprocessing_is_fitted_on_current_and_earlier_folds(spark):
    schema = "fold int, x double, flat double, absent double, kind string"
    values = zip([1.0, 2.0, 3.0, 10.0, None], ["b", "b", "a", "a", None])
    train = [(0, x, 0.1, None, kind) for x, kind in values] + [
        (1, 7.0, 0.1, 1.0, "z")
    ] * 3
    train = create_local_df(spark, train, schema)
    scalings = preprocessing.fit_scalings(
        train, ["x", "flat", "absent"], F.col("fold"), 2
    )
    levels = preprocessing.fit_levels(train, ["kind"], F.col("fold"), 2)
    fold0_x = np.array([1, 2, 3, 10, 2.5])
    fold1_x = np.array([1, 2, 3, 10, 7, 7, 7, 7])
    assert [list(vars(scaling).values()) for scaling in scalings["x"]] == [
        pytest.approx([2.5, 3.7, fold0_x.std()]),
        pytest.approx([7, 5.5, fold1_x.std()]),
    ]
    assert (scalings["flat"][0], scalings["absent"][0]) == (
        Scaling(0.1, 0.1, 1.0),
        None,
    )
    assert (levels.fills, levels.widths) == ({"kind": ["a", "z"]}, [2, 3])

    test_df = create_local_df(
        spark, [(0, None, 2.1, 5.0, None), (1, 5.5, None, 3.0, "c")], schema
    )
    preprocessed_df = preprocessing.one_hot(
        preprocessing.standard_scale(test_df, scalings), levels
    )
    assert collect_sorted_rows(
        preprocessed_df, "fold", "x", "flat", "absent", "kind_slot"
    ) == [
        (0, pytest.approx(-1.2 / fold0_x.std()), 2.0, None, 0),
        (1, 0.0, 0.0, 2.0, None),
    ]


def test_winsor_bounds_and_robust_scaling(spark):
    df = create_local_df(
        spark, [(1, 1), (2, 1), (3, 1), (10, 1), (None, 5)], "x int, flat int"
    )
    assert preprocessing.winsor_bounds(df, "x", 0.01, 0.99) == pytest.approx(
        (1.03, 9.79)
    )
    assert preprocessing.fit_robust_scalings(df, ["x", "flat"]) == {
        "x": Scaling(2.5, 2.5, 3.0),
        "flat": Scaling(1.0, 1.0, 1.0),
    }
