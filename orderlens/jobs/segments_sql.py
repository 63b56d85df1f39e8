"""DuckDB SQL equivalent of the customer overview table."""

from orderlens.plans.inputs_sql import strip_whitespace
from orderlens.plans.mining_sql import abc_classes_cte
from orderlens.plans.segments_sql import RFM_CTE

CUSTOMER_OVERVIEW = f"""
WITH {RFM_CTE}, {abc_classes_cte("customer_id")},
favourites AS (
    SELECT customer_id, {strip_whitespace("dominant_category")} AS top_category
    FROM valid WHERE dominant_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, top_category) = 1),
deliveries AS (
    SELECT customer_id, min(customer_state) AS customer_state,
        count(DISTINCT order_id) FILTER (delay_vs_estimated_days > 0) AS late_orders
    FROM valid GROUP BY 1)
SELECT rfm.*, cohort_month, abc_class, top_category, late_orders, customer_state
FROM rfm JOIN buyers USING (customer_id) JOIN deliveries USING (customer_id)
LEFT JOIN favourites USING (customer_id) LEFT JOIN classes ON member = customer_id"""
