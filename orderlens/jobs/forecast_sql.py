"""DuckDB reference queries for the demand forecast jobs."""

from orderlens.plans.forecast_sql import CATEGORY_BACKTEST

DEMAND_FORECAST_JOB = f"""
WITH {CATEGORY_BACKTEST} SELECT series AS category, model AS winner_model, mae, wape FROM winners"""

WINNER_MODEL_STORE = f"""
WITH {CATEGORY_BACKTEST}
SELECT series AS category, regexp_replace(series, '[/ ]', '_', 'g') AS slug, model AS winner_model,
    if(model = 'baseline_naive_lag1', ys[-1], NULL) AS last_value,
    if(model = 'baseline_ma3', list_avg(ys[-3:]), NULL) AS ma3_value,
    if(model = 'baseline_seasonal_naive12', ys[-1], NULL) AS fallback_last,
    if(model = 'baseline_seasonal_naive12', ys[greatest(1, cut - 11):], NULL) AS season_values,
    if(model = 'ridge_time_features', intercept, NULL) AS intercept,
    if(model = 'ridge_time_features', [w_lag1, w_lag2, w_lag3, w_roll3, w_month_num], NULL)
        AS weights
FROM winners JOIN history USING (series) JOIN ridge USING (series, cut)"""

SAVED_MODEL_FORECASTS = f"""
WITH {CATEGORY_BACKTEST}
SELECT series AS category, month, model AS winner_model, y_true, y_pred
FROM predictions JOIN winners USING (series, model)"""
