"""Test the demand forecasting models on individual time series with known results."""

from datetime import date

import numpy as np
import pytest

from orderlens.analytics import forecast
from orderlens.analytics.forecast import MOVING_AVERAGE, NAIVE, RIDGE, SEASONAL
from orderlens.session import materialize, create_local_df
from orderlens.settings import ForecastSettings
from tests.support import collect_sorted_rows

NOISY_SERIES = np.random.default_rng(2).integers(0, 60, 30).tolist()
SERIES = {
    "rising": list(range(10, 160, 10)),
    "constant": [7] * 15,
    "ended": [5, 9, 4, 8, 6, 7, 3, 9, 5, 8, 6, 1, 0, 0, 0],
    "falling": [*range(130, 0, -10), 0, 0],
    "one year": list(range(12)),
    "too short": list(range(11)),
    "noisy": NOISY_SERIES,
    "yearly": NOISY_SERIES[:12] * 2,
    "settling": [9, 1, 30, 2, 8, 40, 3, 7, 50, 2, 4, 9, 5, 5, 5],
    "huge": [value * 10**9 for value in NOISY_SERIES],
}


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        (name, date(2022 + index // 12, index % 12 + 1, 1), y)
        for name, values in SERIES.items()
        for index, y in enumerate(values)
    ]
    return create_local_df(spark, rows[::-1], "name string, month date, y bigint")


@pytest.fixture(scope="module")
def predictions(series):
    return materialize(
        forecast.predict(forecast.backtest_models(series, "name"), "name")
    )


def _predictions_by_model(predictions, name: str) -> dict[str, list[float]]:
    rows = collect_sorted_rows(
        predictions.where(predictions["name"] == name), "month", "model", "y_pred"
    )
    return {
        model: [y for _, row_model, y in rows if row_model == model]
        for model in forecast.MODELS
    }


def _ridge_by_least_squares(
    values: list[int], alpha: float, horizon: int
) -> np.ndarray:
    rows = [
        [1, *values[t - 3 : t], np.mean(values[t - 3 : t]), t % 12 + 1]
        for t in range(3, len(values))
    ]
    design_matrix = np.array(rows, dtype=float)
    targets = np.array(values[3:-horizon], dtype=float)
    augmented_matrix = np.vstack(
        [design_matrix[:-horizon], np.sqrt(alpha) * np.eye(6)[1:]]
    )
    weights = np.linalg.lstsq(augmented_matrix, np.r_[targets, np.zeros(5)], rcond=0)[0]
    return np.maximum(design_matrix[-horizon:] @ weights, 0)


def test_all_models_on_rising_series(predictions):
    assert _predictions_by_model(predictions, "rising") == {
        NAIVE: [120] * 3,
        MOVING_AVERAGE: [110] * 3,
        SEASONAL: [10, 20, 30],
        RIDGE: pytest.approx([129.698683, 139.698267, 149.697851]),
    }


@pytest.mark.parametrize("name", ["noisy", "huge", "falling"])
def test_ridge_matches_regularized_least_squares(predictions, name):
    expected = _ridge_by_least_squares(SERIES[name], alpha=1, horizon=3)
    assert _predictions_by_model(predictions, name)[RIDGE] == pytest.approx(
        expected, rel=1e-5
    )


def test_models_use_custom_settings(series):
    settings = ForecastSettings(horizon=5, ridge_alpha=40.0)
    actual = forecast.predict(
        forecast.backtest_models(series, "name", settings), "name"
    )
    assert _predictions_by_model(actual, "noisy")[RIDGE] == pytest.approx(
        _ridge_by_least_squares(NOISY_SERIES, 40, 5)
    )
    assert _predictions_by_model(actual, "one year")[RIDGE] == [6] * 5


def test_short_series(predictions):
    assert _predictions_by_model(predictions, "one year")[SEASONAL] == [8] * 3
    assert _predictions_by_model(predictions, "too short")[NAIVE] == []


def test_model_selection_handles_ties_and_zero_test_demand(predictions):
    best_models = {
        row.name: row
        for row in forecast.forecast_winners(predictions, "name").collect()
    }
    assert best_models["rising"].winner_model == RIDGE
    assert best_models["rising"].wape == pytest.approx(0.002155, abs=1e-6)
    assert (best_models["constant"].winner_model, best_models["constant"].mae) == (
        NAIVE,
        0,
    )
    assert (best_models["ended"].winner_model, best_models["ended"].wape) == (
        NAIVE,
        None,
    )


def test_saved_parameters_reproduce_forecasts_for_every_model(series, predictions):
    features = forecast.split_features(series, "name")
    models = forecast.fit_models(features, "name")
    best_models = forecast.forecast_winners(predictions, "name")
    saved_params = materialize(forecast.winner_parameters(models, best_models, "name"))
    actual = collect_sorted_rows(
        forecast.predict_with_saved(saved_params, features, "name")
    )
    assert {row[2] for row in actual} == set(forecast.MODELS)
    assert len(actual) == 3 * best_models.count()
    assert set(actual) < set(
        collect_sorted_rows(predictions, "name", "month", "model", "y_true", "y_pred")
    )
