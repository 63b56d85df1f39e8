"""DuckDB reference queries for the incremental jobs, expressed as full rebuilds."""

from orderlens.plans.inputs_sql import CANCELED, LATE, MONTH, STATUS, fact_ctes

CHANGED_ORDERS = """
latest AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1),
changed_orders AS (
    FROM shop_orders ANTI JOIN latest USING (order_id)
    UNION ALL BY NAME SELECT * EXCLUDE (update_id, updated_at) FROM latest)"""

FACT_INCREMENTAL_MERGE = (
    f"WITH {CHANGED_ORDERS}, {fact_ctes('changed_orders')} FROM fact"
)

MONTHLY_KPI_REFRESH = f"""
WITH {CHANGED_ORDERS},
counts AS (
    SELECT is_after, {MONTH} AS month, [
        count(DISTINCT order_id),
        count(DISTINCT order_id) FILTER ({CANCELED}),
        count(DISTINCT order_id) FILTER ({STATUS} = 'delivered' AND {LATE})] AS figures
    FROM (SELECT false AS is_after, * FROM shop_orders UNION ALL SELECT true, * FROM changed_orders)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
months AS (
    SELECT month, coalesce(any_value(figures) FILTER (NOT is_after), [0, 0, 0]) AS earlier,
        coalesce(any_value(figures) FILTER (is_after), [0, 0, 0]) AS later
    FROM counts GROUP BY 1)
SELECT month, later[1] AS orders, later[2] AS canceled_orders, later[3] AS late_orders,
    later <> earlier AS changed
FROM months"""
