"""DuckDB reference queries for the dataset jobs."""

from orderlens.plans.dataset_sql import (
    HASH_CATEGORY,
    IS_SAMPLED_TO_CANCEL,
    POOL,
    SHIFTED,
)
from orderlens.plans.inputs_sql import FACT, fact_ctes

FACT_ORDERS = f"WITH {FACT} FROM fact"

BUILD_ADAPTED_DATASET = f"""
WITH {SHIFTED}, {POOL},
recoded AS (SELECT product_id, category AS product_category_name FROM ({HASH_CATEGORY})),
adapted AS (
    SELECT shifted.* REPLACE (
        coalesce(member, customer_id) AS customer_id,
        if({IS_SAMPLED_TO_CANCEL}, 'canceled', order_status) AS order_status)
    FROM shifted LEFT JOIN new_customers USING (order_id)),
{fact_ctes("adapted", "recoded")}
FROM fact"""

FACT_CSV_ROUND_TRIP = f"""
WITH {FACT}
SELECT * REPLACE (
    nullif(order_status, '') AS order_status, nullif(order_note, '') AS order_note,
    nullif(dominant_category, '') AS dominant_category, nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state,
    nullif(customer_zip_code_prefix, '') AS customer_zip_code_prefix)
FROM fact"""
