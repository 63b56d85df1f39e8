"""DuckDB SQL equivalent of the KPI job's result."""

from orderlens.plans.inputs_sql import VALID_ROWS
from orderlens.plans.kpis_sql import CUSTOMER_CONCENTRATION, MONTHLY_ORDER_TREND

KPI_REPORT = f"""
WITH {VALID_ROWS},
category_gmv AS (
    SELECT sum(payment_value) AS amount, row_number() OVER (ORDER BY amount DESC) AS place
    FROM valid WHERE dominant_category IS NOT NULL GROUP BY dominant_category),
figures AS (
    SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
        coalesce(sum(payment_value), 0) AS gmv, gmv / nullif(orders, 0) AS mean_ticket,
        avg(canceled::INT) AS cancel_rate,
        (SELECT avg((buyers.orders >= 2)::INT) FROM buyers) AS repeat_share,
        avg(on_time::INT) AS on_time_rate, avg(lead_time) AS lead_time_mean,
        quantile_cont(lead_time, 0.95) AS lead_time_p95, avg(delay_vs_estimated_days) AS delay_mean,
        avg((delay_vs_estimated_days > 0)::INT) AS late_share,
        (SELECT gmv_share FROM ({CUSTOMER_CONCENTRATION}) WHERE segment = 'top20')
            AS top20_customer_share,
        (SELECT avg(growth_pct) FROM ({MONTHLY_ORDER_TREND})) AS monthly_growth_mean,
        count(DISTINCT dominant_category) AS categories,
        (SELECT sum(amount) FILTER (place <= 3) / sum(amount) FROM category_gmv
            HAVING sum(amount) > 0) AS top3_category_share
    FROM valid)
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR kpi IN (*))"""
