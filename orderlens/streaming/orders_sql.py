"""DuckDB batch queries equivalent to the final output of the order streams."""

from orderlens.jobs.incremental_sql import CHANGED_ORDERS
from orderlens.plans.inputs_sql import days

STREAM_ORDER_UPSERT = f"""
WITH {CHANGED_ORDERS}
SELECT * EXCLUDE (update_id, updated_at) REPLACE (
        if(lower(order_status) = 'canceled', NULL, order_delivered_timestamp)
            AS order_delivered_timestamp),
    update_id, updated_at
FROM latest"""

STREAM_PAYMENT_TOTALS = """
SELECT order_id, count(*) AS payment_rows,
    coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value, max(paid_at) AS last_paid_at
FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1"""

STREAM_PAID_ORDERS = f"""
SELECT order_id, customer_id, order_purchase_timestamp, payment_sequential, payment_value, paid_at,
    {days("order_purchase_timestamp", "paid_at")} * 24 AS hours_to_pay
FROM shop_orders JOIN order_payments USING (order_id)
WHERE paid_at BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 168 HOURS"""
