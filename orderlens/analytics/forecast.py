"""Monthly demand forecasting: time series, four models, backtesting and model selection.

A DataFrame of fitted models has one row per series and cut-off. It holds the parameters of all four
models and, in `test`, the months after the cut-off.

The backtest favours ridge: its lag features use actual values, including earlier test months,
while the baselines use only the training months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, clip, safe_ratio
from orderlens.functions.orders import purchase_month
from orderlens.functions.text import slug
from orderlens.operators import timeseries
from orderlens.operators.joins import SkewProbe, colocate, lookup_join
from orderlens.operators.ridge import moments, solve_ridge
from orderlens.operators.timeseries import LAGS
from orderlens.schema import PURCHASE_TS_COL, conform_schema, filter_not_null
from orderlens.settings import ForecastSettings

REQUIRED_COLUMNS = ("order_id", PURCHASE_TS_COL, "dominant_category")

# Model names as they appear in the output, in tie-break order.
NAIVE = "baseline_naive_lag1"
MOVING_AVERAGE = "baseline_ma3"
SEASONAL = "baseline_seasonal_naive12"
RIDGE = "ridge_time_features"
MODELS = (NAIVE, MOVING_AVERAGE, SEASONAL, RIDGE)

RIDGE_FEATURES = (*LAGS, "roll3", "month_num")
SEASON_MONTHS = 12
AVERAGE_MONTHS = 3
MAE_TIE = 1e-9

_INDEPENDENT_FEATURES = (*LAGS, "month_num")


def monthly_demand(df: DataFrame, key: str) -> DataFrame:
    """Count distinct orders as `y` for each non-null `key` and purchase `month`."""
    non_null = filter_not_null(df, key, PURCHASE_TS_COL)
    return non_null.groupBy(key, purchase_month()).agg(
        F.count_distinct("order_id").alias("y")
    )


def category_series(fact: DataFrame, top: int | None) -> DataFrame:
    """Return zero-filled monthly demand for the `top` categories by volume, or all if None.

    Unpaid orders are included.
    """
    fact = conform_schema(fact, "fact table", REQUIRED_COLUMNS)
    orders = fact.select(
        "order_id", PURCHASE_TS_COL, F.col("dominant_category").alias("category")
    )
    monthly = monthly_demand(orders, "category")
    if top is not None:
        monthly = timeseries.top_series_by_volume(monthly, "category", top)
    return timeseries.zero_fill_months(monthly, "category")


def _monthly_sales(
    orders: DataFrame, items: DataFrame, *agg_exprs: Column
) -> GroupedData:
    """Compute `agg_exprs` per order and product, then group by product and purchase month.

    `listings` is the number of rows in `orders` for that order and month.
    """
    order_keys = ["order_id"]
    valid_items = filter_not_null(items, "order_id", "product_id")
    order_lines = (
        colocate(valid_items, order_keys)
        .groupBy("order_id", "product_id")
        .agg(*agg_exprs)
    )
    valid_orders = colocate(
        filter_not_null(orders, "order_id", PURCHASE_TS_COL), order_keys
    )
    order_months = valid_orders.groupBy("order_id", purchase_month()).agg(
        F.count("*").alias("listings")
    )
    return lookup_join(
        order_lines,
        order_months,
        order_keys,
        "inner",
        SkewProbe(valid_items, order_keys),
    ).groupBy("product_id", "month")


def product_series(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return zero-filled monthly demand, in distinct orders, for every ordered product."""
    monthly = _monthly_sales(orders, items, F.count("*").alias("units"))
    return timeseries.zero_fill_months(
        monthly.agg(F.count("*").alias("y")), "product_id"
    )


def product_prices(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's monthly `mean_price`, imputing gaps from its other months."""
    agg_exprs = [F.sum("price").alias("amount"), F.count("*").alias("units")]
    monthly = _monthly_sales(orders, filter_not_null(items, "price"), *agg_exprs)
    order_row_count = F.col("listings")
    mean_price = safe_ratio(
        F.sum(F.col("amount") * order_row_count),
        F.sum(F.col("units") * order_row_count),
    )
    observed = monthly.agg(mean_price.alias("mean_price"))
    dense = timeseries.densify_months(observed, "product_id", "mean_price")
    return timeseries.fill_gaps(dense, "product_id", "mean_price")


def split_features(
    series: DataFrame, key: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Add lag features and a train/test `split` column, dropping series that are too short."""
    features = timeseries.lag_features(series, key)
    return timeseries.temporal_split(
        features, key, settings.horizon, settings.min_months
    )


def _test_month_struct() -> Column:
    return F.struct("month", as_double("y").alias("y_true"), *RIDGE_FEATURES)


def _is_training() -> Column:
    return F.col("split") == "train"


def _collect_test_months() -> Column:
    return F.sort_array(F.collect_list(F.when(~_is_training(), _test_month_struct())))


def fit_models(
    split_series: DataFrame, key: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit the four models on the training months of each series in a single aggregation."""
    is_train = _is_training()
    history = F.sort_array(
        F.collect_list(F.when(is_train, F.struct("month", "y"))), asc=False
    )
    ridge_moments = moments(_INDEPENDENT_FEATURES, "y", "is_fitted")
    features = split_series.withColumn("is_fitted", is_train & F.isnotnull(LAGS[-1]))
    summaries = features.groupBy(key).agg(
        F.count_if(is_train).cast("int").alias("train_months"),
        F.reverse(F.slice(history["y"], 1, SEASON_MONTHS)).alias("season_values"),
        _collect_test_months().alias("test"),
        *(moment.alias(name) for name, moment in ridge_moments.items()),
    )
    return _with_baselines(_with_ridge(summaries, settings))


def backtest_models(
    series: DataFrame, key: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit the four models on each series with enough history, holding out its last months."""
    return fit_models(split_features(series, key, settings), key, settings)


def fit_rolling_origin_models(
    series: DataFrame, key: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit the four models at every cut-off that leaves enough training and test months.

    Each month is a candidate cut-off. Moments accumulate over an expanding window, so the cost is
    linear rather than quadratic in the number of months.
    """
    month_window = timeseries.monthly_window(key)
    expanding_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    ridge_moments = moments(_INDEPENDENT_FEATURES, "y", "is_fitted")
    features = timeseries.lag_features(series, key).withColumn(
        "is_fitted", F.isnotnull(LAGS[-1])
    )
    summaries = features.select(
        key,
        F.row_number().over(month_window).alias("train_months"),
        F.collect_list("y")
        .over(month_window.rowsBetween(1 - SEASON_MONTHS, 0))
        .alias("season_values"),
        F.collect_list(_test_month_struct())
        .over(month_window.rowsBetween(1, settings.horizon))
        .alias("test"),
        *(
            moment.over(expanding_window).alias(name)
            for name, moment in ridge_moments.items()
        ),
    )
    has_min_months = F.col("train_months") + settings.horizon >= settings.min_months
    origins = summaries.where(has_min_months & (F.size("test") == settings.horizon))
    return _with_baselines(_with_ridge(origins, settings))


def _with_baselines(summaries: DataFrame) -> DataFrame:
    """Add the baseline model parameters, all derived from the last 12 training months."""
    season_values = F.col("season_values").cast("array<double>")
    recent = F.slice(F.reverse(season_values), 1, AVERAGE_MONTHS)
    recent_total = F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x)
    return summaries.withColumns(
        {
            "last_value": F.get(recent, 0),
            "ma3_value": safe_ratio(recent_total, F.size(recent)),
            "season_values": season_values,
        }
    )


def _with_ridge(summaries: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute the ridge `intercept` and `weights` from moments; null with too few training rows.

    `roll3` is the mean of the lags, so the five ridge features are collinear (rank four) and their
    normal equations become numerically singular when demand is large. The model is therefore
    solved on the four independent features, with a penalty equivalent to that on all five weights.
    """
    roll3_coefficients = [1 / 3, 1 / 3, 1 / 3, 0]
    to_all_features = np.insert(
        np.eye(len(_INDEPENDENT_FEATURES)), len(LAGS), roll3_coefficients, axis=1
    )
    to_all_weights = np.linalg.pinv(to_all_features)
    penalty = settings.ridge_alpha * to_all_weights.T @ to_all_weights
    weights = [
        F.expr(
            " + ".join(f"{factor!r}D * weights[{i}]" for i, factor in enumerate(row))
        )
        for row in to_all_weights.tolist()
    ]
    has_min_rows = F.col("fitted_rows") >= settings.min_ridge_rows
    parameters = {"intercept": F.col("intercept"), "weights": F.array(*weights)}
    return solve_ridge(summaries, penalty).withColumns(
        {name: F.when(has_min_rows, value) for name, value in parameters.items()}
    )


def forecast_naive() -> Column:
    """Return the last training value."""
    return F.col("last_value")


def forecast_moving_average() -> Column:
    """Return the mean of the last three training values."""
    return F.col("ma3_value")


def forecast_seasonal(step: Column) -> Column:
    """Return the training value a year before test month `step`, or else the naive forecast."""
    prior_year_value = F.get(
        "season_values", F.size("season_values") + step - SEASON_MONTHS
    )
    return F.coalesce(prior_year_value, forecast_naive())


def forecast_ridge() -> Column:
    """Return the ridge prediction floored at 0, or the naive forecast if too few rows to fit."""
    terms = (f"weights[{index}] * {name}" for index, name in enumerate(RIDGE_FEATURES))
    return F.coalesce(
        clip(F.expr(" + ".join(["intercept", *terms])), low=0.0), forecast_naive()
    )


def predict(models: DataFrame, key: str) -> DataFrame:
    """Return one prediction per fitted model and test month.

    The output columns are `key`, train_months, model, month, y_true and y_pred.
    """
    forecasts = {
        NAIVE: forecast_naive(),
        MOVING_AVERAGE: forecast_moving_average(),
        SEASONAL: forecast_seasonal(F.col("step")),
        RIDGE: forecast_ridge(),
    }
    forecast_map = F.map_from_arrays(
        F.lit(list(forecasts)), F.array(*forecasts.values())
    )
    return (
        models.select("*", F.posexplode("test").alias("step", "tested"))
        .select("*", "tested.*")
        .select("*", F.explode(forecast_map).alias("model", "y_pred"))
        .select(key, "train_months", "model", "month", "y_true", "y_pred")
    )


def _absolute_error() -> Column:
    return F.abs(F.col("y_true") - F.col("y_pred"))


def _error_metrics(predictions: DataFrame, key: str) -> DataFrame:
    return predictions.groupBy(key, "model").agg(
        F.avg(_absolute_error()).alias("mae"),
        safe_ratio(F.sum(_absolute_error()), F.sum(F.abs("y_true"))).alias("wape"),
        F.count("*").cast("int").alias("test_months"),
        (F.max("train_months") - F.min("train_months") + 1).alias("origins"),
        F.max("train_months").alias("train_months"),
    )


def forecast_metrics(predictions: DataFrame, key: str) -> DataFrame:
    """Compute MAE and WAPE per series and model. WAPE is null when total demand is zero."""
    return _error_metrics(predictions, key).drop("origins")


def rolling_metrics(predictions: DataFrame, key: str) -> DataFrame:
    """Compute each model's MAE and WAPE pooled over all cut-offs; `origins` counts the cut-offs."""
    return _error_metrics(predictions, key).select(
        key, "model", "origins", "mae", "wape"
    )


def forecast_winners(predictions: DataFrame, key: str) -> DataFrame:
    """Select the model with the lowest MAE per series; ties within `MAE_TIE` go to the simplest."""
    errors = predictions.groupBy(key).agg(
        F.avg(F.abs("y_true")).alias("mean_demand"),
        F.sum(F.when(F.col("model") == NAIVE, F.col("y_true")))
        .cast("long")
        .alias("test_orders"),
        *(
            F.avg(F.when(F.col("model") == model, _absolute_error())).alias(model)
            for model in MODELS
        ),
    )
    mae_threshold = F.least(*MODELS) + MAE_TIE
    candidates = [
        F.when(
            F.col(model) <= mae_threshold,
            F.struct(F.lit(model).alias("winner_model"), F.col(model).alias("mae")),
        )
        for model in MODELS
    ]
    wape = safe_ratio("winner.mae", "mean_demand").alias("wape")
    best_models = errors.withColumn("winner", F.coalesce(*candidates))
    return best_models.select(key, "winner.*", wape, "test_orders")


def ridge_weights(models: DataFrame, key: str) -> DataFrame:
    """Return the ridge parameters for each series, with one column per weight."""
    weights = [
        F.get("weights", i).alias(f"w_{name}") for i, name in enumerate(RIDGE_FEATURES)
    ]
    train_rows = F.col("fitted_rows").cast("int").alias("train_rows")
    return models.select(key, train_rows, "intercept", *weights)


def winner_parameters(models: DataFrame, best_models: DataFrame, key: str) -> DataFrame:
    """Return each series' best model and its parameters; other models' parameters are null."""
    parameter_sources = {
        "last_value": (NAIVE, "last_value"),
        "ma3_value": (MOVING_AVERAGE, "ma3_value"),
        "fallback_last": (SEASONAL, "last_value"),
        "season_values": (SEASONAL, "season_values"),
        "intercept": (RIDGE, "intercept"),
        "weights": (RIDGE, "weights"),
    }
    parameter_columns = [
        F.when(F.col("winner_model") == model, F.col(source)).alias(name)
        for name, (model, source) in parameter_sources.items()
    ]
    key_slug = slug(F.col(key).cast("string")).alias("slug")
    return models.join(best_models, key).select(
        key, key_slug, "winner_model", *parameter_columns
    )


def predict_with_saved(
    parameters: DataFrame, split_series: DataFrame, key: str
) -> DataFrame:
    """Forecast the test months of `split_series` from `winner_parameters`, without refitting."""
    test_sets = split_series.groupBy(key).agg(
        F.count_if(_is_training()).alias("train_months"),
        _collect_test_months().alias("test"),
    )
    models = parameters.withColumn(
        "last_value", F.coalesce("last_value", "fallback_last")
    )
    return _select_winner_predictions(
        predict(test_sets.join(models, key), key), parameters, key
    )


def _select_winner_predictions(
    predictions: DataFrame, best_models: DataFrame, key: str
) -> DataFrame:
    renamed = predictions.withColumnRenamed("model", "winner_model")
    best_predictions = renamed.join(best_models, [key, "winner_model"], "semi")
    return best_predictions.select(key, "month", "winner_model", "y_true", "y_pred")


def backtest_series(
    series: DataFrame, predictions: DataFrame, key: str, num_months: int
) -> DataFrame:
    """Join the last `num_months` actual values of each backtested series to its ridge forecasts."""
    forecasts = (
        predictions.where(F.col("model") == RIDGE)
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "y_pred"))).alias(
                "by_month"
            )
        )
    )
    recent = series.withColumn("left", timeseries.months_remaining(key)).where(
        F.col("left") < num_months
    )
    return recent.join(forecasts, key).select(
        key,
        "month",
        as_double("y").alias("y_true"),
        F.try_element_at("by_month", "month").alias("ridge_pred"),
    )


def forecast_next_month(
    series: DataFrame, key: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Refit each series' best backtest model on its full history and forecast the next month."""
    best_models = forecast_winners(
        predict(backtest_models(series, key, settings), key), key
    )
    extended = timeseries.lag_features(timeseries.with_next_month(series, key), key)
    models = fit_models(
        timeseries.temporal_split(extended, key, horizon=1), key, settings
    )
    return _select_winner_predictions(predict(models, key), best_models, key).drop(
        "y_true"
    )
