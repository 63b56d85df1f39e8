"""Monthly demand and forecast reports at category and product level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import forecast
from orderlens.plans.inputs import fact_view
from orderlens.settings import ForecastSettings
from orderlens.sources.tables import ORDER_ITEMS, ORDERS, read_tables

_DEFAULTS = ForecastSettings()


def _product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_series(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def _run_backtest(series: DataFrame, key: str, settings: ForecastSettings) -> DataFrame:
    return forecast.predict(forecast.backtest_models(series, key, settings), key)


def demand_series(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Return zero-filled monthly order counts for the top categories by volume."""
    fact = fact_view(spark, data_dir, payments=False, addresses=False)
    return forecast.category_series(fact, settings.top_series)


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Predict each top category's holdout months with three baselines and a ridge model."""
    series = demand_series(spark, data_dir, settings)
    return _run_backtest(series, "category", settings).drop("train_months")


def ridge_demand_models(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Return the intercept and coefficients of each top category's ridge model."""
    series = demand_series(spark, data_dir, settings)
    models = forecast.backtest_models(series, "category", settings)
    return forecast.ridge_weights(models, "category")


def forecast_metrics(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Compute backtest error metrics for all four models on each top category."""
    series = demand_series(spark, data_dir, settings)
    return forecast.forecast_metrics(
        _run_backtest(series, "category", settings), "category"
    )


def backtest_series(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Return recent actual demand and the ridge model's test predictions for charting."""
    series = demand_series(spark, data_dir, settings)
    predictions = _run_backtest(series, "category", settings)
    chart_months = settings.chart_history_months + settings.horizon
    return forecast.backtest_series(series, predictions, "category", chart_months)


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Compute error metrics for all categories across every historical forecast origin.

    Using multiple origins keeps the model comparison from depending on a single holdout period.
    """
    fact = fact_view(spark, data_dir, payments=False, addresses=False)
    series = forecast.category_series(fact, top=None)
    models = forecast.fit_rolling_origin_models(series, "category", settings)
    return forecast.rolling_metrics(forecast.predict(models, "category"), "category")


def forecast_next_month(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Forecast next month's orders for each top category using its best backtested model."""
    series = demand_series(spark, data_dir, settings)
    return forecast.forecast_next_month(series, "category", settings)


def product_demand_features(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Return zero-filled monthly demand per product, with lag features and a train/test split."""
    return forecast.split_features(
        _product_series(spark, data_dir), "product_id", settings
    )


def product_forecast_winners(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Select the best of the four demand models for each product."""
    predictions = _run_backtest(
        _product_series(spark, data_dir), "product_id", settings
    )
    return forecast.forecast_winners(predictions, "product_id")


def product_forecast_next_month(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = _DEFAULTS
) -> DataFrame:
    """Forecast next month's orders for each product using its best model, for replenishment."""
    return forecast.forecast_next_month(
        _product_series(spark, data_dir), "product_id", settings
    )


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices per product, forward-filling and then backward-filling gaps."""
    return forecast.product_prices(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))
