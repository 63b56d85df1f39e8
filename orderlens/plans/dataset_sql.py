"""DuckDB reference queries for the data quality checks and preparation steps."""

from __future__ import annotations

from orderlens.plans.inputs_sql import FACT, STATUS, strip_whitespace


def _hash(salt: str, key: str) -> str:
    return f"('0x' || substr(md5('42:{salt}:' || {key}), 1, 8))::BIGINT"


def _key_audit(table: str, key: str, parent_table: str) -> str:
    conflicts = f"""(SELECT count(*) FROM (
        SELECT 1 FROM (SELECT DISTINCT * FROM {table})
        WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"""
    orphans = (
        f"(SELECT count({key}) FROM {table} ANTI JOIN {parent_table} USING ({key}))"
    )
    return f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name,
        (SELECT count(*) FROM {table}) AS total_rows,
        (SELECT count(*) - count({key}) FROM {table}) AS null_rows,
        count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(max(n), 0) AS max_rows_per_key,
        {conflicts if table == parent_table else "NULL"}::BIGINT AS conflicting_keys,
        {"NULL" if table == parent_table else orphans}::BIGINT AS orphan_rows
    FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"""


INPUT_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_audit("shop_orders", "order_id", "shop_orders"),
        _key_audit("shop_customers", "customer_id", "shop_customers"),
        _key_audit("shop_products", "product_id", "shop_products"),
        _key_audit("shop_orders", "customer_id", "shop_customers"),
        _key_audit("order_items", "order_id", "shop_orders"),
        _key_audit("order_items", "product_id", "shop_products"),
        _key_audit("order_payments", "order_id", "shop_orders"),
    ]
)

DATASET_SANITY = """
SELECT count(DISTINCT order_id) AS orders,
    avg(coalesce(lower(order_status) = 'canceled', false)::INT) AS cancel_rate,
    (SELECT avg((n >= 2)::INT) FROM (
        SELECT count(DISTINCT order_id) AS n FROM shop_orders
        WHERE customer_id IS NOT NULL GROUP BY customer_id)) AS repeat_share
FROM shop_orders"""

ANALYSIS_ROW_COUNTS = f"""
WITH {FACT},
reasons AS (
    SELECT if(order_purchase_timestamp IS NULL, 'no_purchase_time', NULL) AS undated,
        if(payment_value IS NULL, 'no_payment', NULL) AS unpaid,
        if(dominant_category IS NULL, 'no_category', NULL) AS uncategorised,
        if(customer_id IS NULL, 'no_customer', NULL) AS anonymous,
        if({STATUS} = 'delivered', NULL, 'not_delivered') AS undelivered,
        if(order_estimated_delivery_date IS NULL, 'no_estimate', NULL) AS unpromised,
        if(order_delivered_timestamp IS NULL, 'no_delivery_time', NULL) AS untimed,
        if(payment_value < 0, 'negative_payment', NULL) AS refunded
    FROM fact),
outcomes AS (
    SELECT unnest(['kpi', 'forecast', 'delay', 'segments', 'baskets', 'abc']) AS analysis,
        unnest([
            coalesce(undated, unpaid, 'kept'),
            coalesce(undated, uncategorised, 'kept'),
            coalesce(undelivered, undated, unpromised, untimed, 'kept'),
            coalesce(undated, unpaid, anonymous, 'kept'),
            coalesce(undated, unpaid, anonymous, uncategorised, 'kept'),
            coalesce(undated, unpaid, refunded, 'kept')]) AS outcome
    FROM reasons)
SELECT analysis, outcome, count(*) AS fact_rows FROM outcomes GROUP BY ALL"""

ORDER_CONTENTS = f"""
WITH {FACT}
SELECT order_id, items, dominant_category FROM item_counts LEFT JOIN dominant USING (order_id)
WHERE order_id IS NOT NULL"""

SHIFTED = """
shift AS (
    SELECT to_microseconds(coalesce(
        epoch_us(TIMESTAMP '2026-02-01') - epoch_us(max(order_delivered_timestamp)), 0))
    FROM shop_orders),
shifted AS (
    SELECT * REPLACE (
        order_purchase_timestamp + (FROM shift) AS order_purchase_timestamp,
        order_approved_at + (FROM shift) AS order_approved_at,
        order_delivered_timestamp + (FROM shift) AS order_delivered_timestamp,
        order_estimated_delivery_date + (FROM shift) AS order_estimated_delivery_date)
    FROM shop_orders)"""

SHIFT_DATES = f"WITH {SHIFTED} SELECT * EXCLUDE (order_note) FROM shifted"

HASH_CATEGORY = f"""
SELECT product_id, product_category_name,
    CASE WHEN name <> '' THEN 'cat_' || (
        (('0x' || substr(md5(name), 1, 16))::UBIGINT::UHUGEINT << 64::UHUGEINT)
        + ('0x' || substr(md5(name), 17))::UBIGINT::UHUGEINT) % 10::UHUGEINT
    ELSE 'Otros' END AS category
FROM (SELECT *, lower({strip_whitespace("product_category_name")}) AS name FROM shop_products)"""

POOL = f"""
pool AS (
    SELECT customer_id AS member,
        row_number() OVER (ORDER BY {_hash("pool", "customer_id")}, customer_id) - 1 AS place
    FROM (SELECT DISTINCT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
    QUALIFY place < greatest(1, count(*) OVER () // 4)),
picks AS (
    SELECT DISTINCT order_id,
        {_hash("pick", "order_id")} % (SELECT max(place) + 1 FROM pool) AS place
    FROM shop_orders WHERE {_hash("repeat", "order_id")} / 4294967296 < 0.18),
new_customers AS (SELECT order_id, member FROM picks JOIN pool USING (place))"""

REASSIGN_SAMPLED_KEYS = f"""
WITH {POOL}
SELECT order_id, customer_id AS original_customer_id,
    coalesce(member, customer_id) AS customer_id, member IS NOT NULL AS reassigned
FROM shop_orders LEFT JOIN new_customers USING (order_id)"""

IS_SAMPLED_TO_CANCEL = (
    f"coalesce({_hash('cancel', 'order_id')} / 4294967296 < 0.07, false)"
)

CANCEL_SAMPLED_ORDERS = f"""
SELECT * EXCLUDE (order_note) REPLACE (
    if(sampled, 'canceled', order_status) AS order_status,
    if(sampled OR lower(order_status) = 'canceled', NULL, order_delivered_timestamp)
        AS order_delivered_timestamp)
FROM (SELECT *, {IS_SAMPLED_TO_CANCEL} AS sampled FROM shop_orders)"""
