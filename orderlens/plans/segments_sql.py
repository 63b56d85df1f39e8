"""DuckDB reference queries for the RFM reports that do not involve clustering."""

from __future__ import annotations

from orderlens.plans.inputs_sql import VALID_ROWS, safe_divide


def _robust_scale_sql(column: str) -> str:
    q1, median, q3 = (
        f"quantile_cont({column}, {q}) OVER ()" for q in (0.25, 0.5, 0.75)
    )
    return f"({column} - {median}) / coalesce(nullif({q3} - {q1}, 0), 1)"


RFM_CTE = f"""{VALID_ROWS},
rfm AS (
    SELECT customer_id, orders AS frequency_orders, gmv::DOUBLE AS monetary_value,
        1 + ((SELECT epoch_us(max(order_purchase_timestamp)) FROM valid) - epoch_us(last_purchase))
            // 86400000000 AS recency_days
    FROM buyers)"""

_CLIPPED_RFM_CTE = f"""{RFM_CTE},
clipped AS (
    FROM (
        SELECT * REPLACE (least(
            greatest(monetary_value, quantile_cont(monetary_value, 0.01) OVER ()),
            quantile_cont(monetary_value, 0.99) OVER ()) AS monetary_value)
        FROM rfm)
    WHERE monetary_value >= 0)"""

CUSTOMER_RFM = f"WITH {RFM_CTE} FROM rfm"

RFM_SCALED = f"""
WITH {_CLIPPED_RFM_CTE}
SELECT *, {_robust_scale_sql("recency_days")} AS recency_scaled,
    {_robust_scale_sql("frequency_orders")} AS frequency_scaled,
    {_robust_scale_sql("monetary_value")} AS monetary_scaled
FROM clipped"""

RFM_TIER_PROFILE = f"""
WITH {_CLIPPED_RFM_CTE},
tiers AS (
    SELECT *, recency_days <= median(recency_days) OVER () AS is_recent,
        frequency_orders > median(frequency_orders) OVER () AS is_frequent,
        monetary_value > median(monetary_value) OVER () AS is_big_spender
    FROM clipped)
SELECT is_recent, is_frequent, is_big_spender, count(*) AS customers,
    avg(recency_days) AS mean_recency_days, avg(frequency_orders) AS mean_frequency_orders,
    avg(monetary_value) AS mean_monetary_value,
    {safe_divide("sum(monetary_value)", "SELECT sum(monetary_value) FROM clipped")} AS revenue_share
FROM tiers GROUP BY 1, 2, 3"""
