"""Backtest demand models for the top categories and save the best model per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import forecast
from orderlens.plans.forecast import demand_series
from orderlens.plans.inputs import fact_view
from orderlens.session import run_in_parallel, materialize, scratch_scope
from orderlens.settings import ForecastSettings
from orderlens.sources.outputs import OutputFolder

_KEY = "category"
_WINNERS_PATH = "models/demand_winners"
_WINNER_SCHEMA = """category string, slug string, winner_model string, last_value double,
    ma3_value double, fallback_last double, season_values array<double>, intercept double,
    weights array<double>"""


def save_winner_models(models: DataFrame, out: OutputFolder) -> None:
    """Overwrite the saved best-model parameters, with one JSON record per category."""
    winners = forecast.forecast_winners(forecast.predict(models, _KEY), _KEY)
    out.write(_WINNERS_PATH, forecast.winner_parameters(models, winners, _KEY), "json")


def load_winner_models(out: OutputFolder) -> DataFrame:
    """Load the model parameters written by `save_winner_models`."""
    return out.read(_WINNERS_PATH, "json", _WINNER_SCHEMA)


def run(
    fact: DataFrame, out: OutputFolder, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Write predictions, metrics, chart data and the best models; return the best-model summary."""
    with scratch_scope() as materialize_result:
        series = forecast.category_series(fact, settings.top_series)
        models = materialize(forecast.backtest_models(series, _KEY, settings))
        predictions = forecast.predict(models, _KEY)
        winners = forecast.forecast_winners(predictions, _KEY).drop("test_orders")
        chart_months = settings.chart_history_months + settings.horizon
        tables = {
            "forecast_predictions_test": predictions.drop("train_months"),
            "forecast_metrics": forecast.forecast_metrics(predictions, _KEY),
            "forecast_winners_summary": winners.orderBy(
                F.asc_nulls_last("wape"), "mae", _KEY
            ),
            "charts/backtest_series": forecast.backtest_series(
                series, predictions, _KEY, chart_months
            ),
        }
        return run_in_parallel(
            out.spark,
            lambda: materialize_result(winners),
            lambda: out.publish(tables),
            lambda: save_winner_models(models, out),
        )[0]


def demand_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Backtest on the shop tables and return each top category's best model and error metrics."""
    fact = fact_view(spark, data_dir, payments=False, addresses=False)
    return run(fact, OutputFolder.at(spark, output_dir), settings)


def winner_model_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Save only the best models' parameters for reuse, then read them back and return them."""
    models = forecast.backtest_models(
        demand_series(spark, data_dir, settings), _KEY, settings
    )
    out = OutputFolder.at(spark, output_dir)
    save_winner_models(materialize(models), out)
    return load_winner_models(out)


def saved_model_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Save and reload the best models, then predict their test months as a release check."""
    features = forecast.split_features(
        demand_series(spark, data_dir, settings), _KEY, settings
    )
    out = OutputFolder.at(spark, output_dir)
    save_winner_models(materialize(forecast.fit_models(features, _KEY, settings)), out)
    return forecast.predict_with_saved(load_winner_models(out), features, _KEY)
