"""DuckDB batch queries equivalent to the final output of the summary streams."""

from orderlens.plans.forecast_sql import MONTHLY_DEMAND
from orderlens.plans.inputs_sql import DELIVERED, LATE, days
from orderlens.plans.segments_sql import RFM_CTE

STREAM_MONTHLY_DEMAND = MONTHLY_DEMAND

STREAM_CUSTOMER_RFM = f"""
WITH {RFM_CTE}
SELECT customer_id, frequency_orders, monetary_value, cohort_month, last_purchase, recency_days
FROM rfm JOIN buyers USING (customer_id)"""

STREAM_DAILY_LATE_RATE = f"""
SELECT order_delivered_timestamp::DATE AS delivery_day, count(*) AS delivered_rows,
    count(*) FILTER ({LATE}) AS late_rows, late_rows / delivered_rows AS late_rate,
    max({days("order_estimated_delivery_date", "order_delivered_timestamp")}) AS max_delay_days
FROM shop_orders WHERE {DELIVERED} GROUP BY 1"""
