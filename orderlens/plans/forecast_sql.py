"""DuckDB reference queries for the demand and forecast reports."""

from __future__ import annotations

from orderlens.plans.inputs_sql import FACT, MONTH, safe_divide

_FEATURES = ("lag1", "lag2", "lag3", "roll3", "month_num")


def _ridge_ctes() -> str:
    """Build the CTEs for `ridge`, solving the normal equations by Gauss-Jordan elimination."""
    size, cols = len(_FEATURES), (*_FEATURES, "y")
    indices = [(i, j) for i in range(size) for j in range(size + 1)]
    matrix = [
        f"covar_pop({cols[i]}, {cols[j]}) * count(*) + {int(i == j)}"
        for i, j in indices
    ]
    ctes = [f"""step0 AS (
        SELECT series, cut, count(*)::INT AS train_rows,
            {", ".join(f"avg({col}) AS mean_{col}" for col in cols)},
            {", ".join(f"{term} AS a{i}{j}" for term, (i, j) in zip(matrix, indices))}
        FROM features JOIN cuts ON t > 3 AND t <= cut GROUP BY ALL)"""]
    for k in range(size):
        updates = [
            f"a{i}{j} - a{i}{k} * (a{k}{j} / a{k}{k}) AS a{i}{j}"
            for i, j in indices
            if i != k < j
        ]
        ctes.append(
            f"step{k + 1} AS (SELECT * REPLACE ({', '.join(updates)}) FROM step{k})"
        )
    weights = ", ".join(
        f"a{i}{size} / a{i}{i} AS w_{name}" for i, name in enumerate(_FEATURES)
    )
    intercept = " - ".join(
        ["mean_y", *(f"w_{name} * mean_{name}" for name in _FEATURES)]
    )
    query = f"SELECT series, cut, train_rows, {weights}, {intercept} AS intercept FROM step{size}"
    return ",\n".join([*ctes, f"ridge AS ({query})"])


# Densify every series in `monthly (series, month, y)` over the shared month range.
_DENSE = """
calendar AS (
    SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)::DATE[] AS months
    FROM monthly),
grid AS (
    SELECT series, unnest((FROM calendar)) AS month FROM (SELECT DISTINCT series FROM monthly)),
dense AS (
    SELECT series, month, coalesce(y, 0) AS y FROM grid LEFT JOIN monthly USING (series, month)),
features AS (
    SELECT *, lag(y, 1) OVER w AS lag1, lag(y, 2) OVER w AS lag2, lag(y, 3) OVER w AS lag3,
        avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3,
        month(month)::INT AS month_num, row_number() OVER w AS t,
        count(*) OVER (PARTITION BY series) AS n
    FROM dense WINDOW w AS (PARTITION BY series ORDER BY month) QUALIFY n >= 12)"""

_CATEGORY_DEMAND = f"""{FACT},
demand AS (
    SELECT dominant_category AS series, {MONTH} AS month, count(DISTINCT order_id) AS y FROM fact
    WHERE dominant_category IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL)"""

_TOP_CATEGORIES = f"""{_CATEGORY_DEMAND},
monthly AS (
    FROM demand
    WHERE series IN (SELECT series FROM demand GROUP BY 1 ORDER BY sum(y) DESC, series LIMIT 6)),
{_DENSE}"""

_PRODUCTS = f"""
monthly AS (
    SELECT product_id AS series, {MONTH} AS month, count(DISTINCT order_id) AS y
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL),
{_DENSE}"""

_RIDGE_VALUE = (
    f"greatest(0, intercept + {' + '.join(f'w_{x} * {x}' for x in _FEATURES)})"
)

# Backtest the four models, training on the first `cut` months for each row of `cuts`.
_BACKTEST = f"""{_ridge_ctes()},
history AS (
    SELECT series, cut, list(y::DOUBLE ORDER BY t) AS ys
    FROM features JOIN cuts ON t <= cut GROUP BY ALL),
predictions AS (
    SELECT series, cut, month, y::DOUBLE AS y_true, unnest([1, 2, 3, 4]) AS preference,
        unnest(['baseline_naive_lag1', 'baseline_ma3', 'baseline_seasonal_naive12',
            'ridge_time_features']) AS model,
        unnest([ys[-1], list_avg(ys[-3:]), if(t > 12, ys[t - 12], ys[-1]), {_RIDGE_VALUE}])
            AS y_pred
    FROM features JOIN history USING (series) JOIN ridge USING (series, cut)
    WHERE t > cut AND t <= cut + 3),
errors AS (
    SELECT series, model, preference, avg(abs(y_true - y_pred)) AS mae,
        {safe_divide("sum(abs(y_true - y_pred))", "sum(y_true)")} AS wape,
        sum(y_true)::BIGINT AS test_orders, count(DISTINCT cut)::INT AS origins,
        max(cut)::INT AS train_months
    FROM predictions GROUP BY ALL),
winners AS (
    FROM (FROM errors QUALIFY mae <= min(mae) OVER (PARTITION BY series) + 1e-9)
    QUALIFY preference = min(preference) OVER (PARTITION BY series))"""

_LAST_QUARTER = f"cuts AS (SELECT DISTINCT n - 3 AS cut FROM features), {_BACKTEST}"

_NEXT_MONTH = f"""
cuts AS (SELECT DISTINCT unnest([n - 3, n]) AS cut FROM features), {_BACKTEST},
upcoming AS (
    SELECT series, n AS cut, (month + INTERVAL 1 MONTH)::DATE AS next_month,
        y AS lag1, lag1 AS lag2, lag2 AS lag3, (y + lag1 + lag2) / 3 AS roll3,
        month_num % 12 + 1 AS month_num
    FROM features WHERE t = n),
forecasts AS (
    SELECT series, next_month AS month, model AS winner_model,
        [ys[-1], list_avg(ys[-3:]), ys[-12], {_RIDGE_VALUE}][preference] AS y_pred
    FROM upcoming JOIN history USING (series, cut) JOIN ridge USING (series, cut)
    JOIN winners USING (series))"""

CATEGORY_BACKTEST = f"{_TOP_CATEGORIES}, {_LAST_QUARTER}"

MONTHLY_DEMAND = (
    f"WITH {_CATEGORY_DEMAND} SELECT series AS category, month, y FROM demand"
)

DEMAND_SERIES = f"WITH {_TOP_CATEGORIES} SELECT series AS category, month, y FROM dense"

FORECAST_BACKTEST = f"""
WITH {CATEGORY_BACKTEST} SELECT series AS category, model, month, y_true, y_pred FROM predictions"""

RIDGE_DEMAND_MODELS = f"""
WITH {CATEGORY_BACKTEST}
SELECT series AS category, train_rows, intercept, w_lag1, w_lag2, w_lag3, w_roll3, w_month_num
FROM ridge"""

FORECAST_METRICS = f"""
WITH {CATEGORY_BACKTEST}
SELECT series AS category, model, mae, wape, 3 AS test_months, train_months FROM errors"""

BACKTEST_SERIES = f"""
WITH {CATEGORY_BACKTEST}
SELECT series AS category, month, y::DOUBLE AS y_true, y_pred AS ridge_pred
FROM features LEFT JOIN (FROM predictions WHERE model = 'ridge_time_features') USING (series, month)
WHERE t > n - 9"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {_CATEGORY_DEMAND}, monthly AS (FROM demand), {_DENSE},
cuts AS (SELECT DISTINCT t AS cut FROM features WHERE t BETWEEN 9 AND n - 3), {_BACKTEST}
SELECT series AS category, model, origins, mae, wape FROM errors"""

FORECAST_NEXT_MONTH = f"""
WITH {_TOP_CATEGORIES}, {_NEXT_MONTH} SELECT * RENAME (series AS category) FROM forecasts"""

PRODUCT_DEMAND_FEATURES = f"""
WITH {_PRODUCTS}
SELECT series AS product_id, * EXCLUDE (series, t, n), if(t > n - 3, 'test', 'train') AS split
FROM features"""

PRODUCT_FORECAST_WINNERS = f"""
WITH {_PRODUCTS}, {_LAST_QUARTER}
SELECT series AS product_id, model AS winner_model, mae, wape, test_orders FROM winners"""

PRODUCT_FORECAST_NEXT_MONTH = f"""
WITH {_PRODUCTS}, {_NEXT_MONTH} SELECT * RENAME (series AS product_id) FROM forecasts"""

FILL_PRICE_GAPS = f"""
WITH monthly AS (
    SELECT product_id AS series, {MONTH} AS month, avg(price) AS y
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL),
{_DENSE},
carried AS (
    SELECT *, last_value(y IGNORE NULLS) OVER w AS earlier,
        first_value(y IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS later
    FROM grid LEFT JOIN monthly USING (series, month)
    WINDOW w AS (PARTITION BY series ORDER BY month))
SELECT series AS product_id, month, coalesce(y, earlier, later) AS mean_price,
    CASE WHEN y IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
        ELSE 'backward' END AS fill_kind
FROM carried"""
