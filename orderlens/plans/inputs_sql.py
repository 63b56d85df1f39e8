"""The fact table in DuckDB SQL, as common table expressions for the other `_sql` modules.

These modules define each report's expected output in plain SQL and are not designed to scale.
The tests compare every report against its reference query.
"""

from __future__ import annotations


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def days(start: str, end: str) -> str:
    """Return SQL for the fractional days between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def fact_ctes(orders: str = "shop_orders", products: str = "shop_products") -> str:
    """Build the CTEs that define `fact` from the given orders and products tables."""
    return f"""
    cleared AS (
        SELECT * REPLACE (
            CASE WHEN lower(order_status) IS DISTINCT FROM 'canceled'
                THEN order_delivered_timestamp END AS order_delivered_timestamp)
        FROM {orders}),
    item_counts AS (SELECT order_id, count(order_item_id) AS items FROM order_items GROUP BY 1),
    paid AS (
        SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value
        FROM order_payments GROUP BY 1),
    dominant AS (
        SELECT order_id, product_category_name AS dominant_category
        FROM order_items JOIN {products} USING (product_id)
        WHERE product_category_name IS NOT NULL
        GROUP BY order_id, product_category_name
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1),
    fact AS (
        SELECT cleared.*, items, payment_value, dominant_category,
            customer_city, customer_state, customer_zip_code_prefix,
            {days("order_purchase_timestamp", "order_delivered_timestamp")}
                AS delivery_lead_time_days,
            {days("order_estimated_delivery_date", "order_delivered_timestamp")}
                AS delay_vs_estimated_days,
            coalesce(order_delivered_timestamp <= order_estimated_delivery_date, false) AS on_time
        FROM cleared
        LEFT JOIN item_counts USING (order_id)
        LEFT JOIN paid USING (order_id)
        LEFT JOIN dominant USING (order_id)
        LEFT JOIN shop_customers USING (customer_id))"""


STATUS = f"lower({strip_whitespace('order_status')})"
CANCELED = f"coalesce({STATUS} IN ('canceled', 'cancelled'), false)"
DELIVERED = f"""{STATUS} = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL AND order_delivered_timestamp IS NOT NULL"""
LATE = "(order_delivered_timestamp > order_estimated_delivery_date)"
MONTH = "date_trunc('month', order_purchase_timestamp)::DATE"

FACT = fact_ctes()

VALID_ROWS = f"""{FACT},
    valid AS (
        SELECT *, {MONTH} AS month, {CANCELED} AS canceled,
            CASE WHEN delivery_lead_time_days >= 0 THEN delivery_lead_time_days END AS lead_time
        FROM fact WHERE order_purchase_timestamp IS NOT NULL AND payment_value IS NOT NULL),
    buyers AS (
        SELECT customer_id, count(DISTINCT order_id) AS orders, sum(payment_value) AS gmv,
            min(month) AS cohort_month, max(order_purchase_timestamp) AS last_purchase
        FROM valid WHERE customer_id IS NOT NULL GROUP BY 1)"""
