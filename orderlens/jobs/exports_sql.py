"""DuckDB reference queries for the raw CSV export jobs."""

from __future__ import annotations

from orderlens.plans.inputs_sql import days, strip_whitespace

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _split(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text} || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all({text} || ',', '({_FIELD_PATTERN}),', 1)] END"""


def _text_field_sql(name: str) -> str:
    field = f"fields[list_position(available, '{name}')]"
    return f"if({field} IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, {field})"


def _timestamp_field_sql(name: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)? *"
    return f"""CASE WHEN regexp_full_match({_text_field_sql(name)}, '{pattern}')
        AND trim({_text_field_sql(name)}) NOT LIKE '0000%'
        THEN try_cast(trim({_text_field_sql(name)}) AS TIMESTAMP) END AS {name}"""


_FILES_CTES = """
wanted(table_name, aliases, expected) AS (VALUES
    ('orders', ['df_orders', 'df_orders_dataset', 'orders'],
        ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_timestamp', 'order_estimated_delivery_date']),
    ('order_items', ['df_orderitems', 'df_order_items', 'orderitems', 'order_items'],
        ['order_id', 'order_item_id', 'product_id']),
    ('payments', ['df_payments', 'payments'], ['order_id', 'payment_value']),
    ('customers', ['df_customers', 'customers'],
        ['customer_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']),
    ('products', ['df_products', 'products'], ['product_id', 'product_category_name'])),
listing AS (
    SELECT folder, file_name, count(*) FILTER (line_no > 1) AS data_lines,
        CASE WHEN file_name LIKE '%.csv' THEN lower(file_name[:-5]) END AS stem
    FROM export_lines GROUP BY 1, 2),
trials AS (
    SELECT *, CASE WHEN list_contains(aliases, stem) THEN 'exact'
        WHEN list_bool_or([contains(replace(stem, '_', ''), replace(a, '_', '')) FOR a IN aliases])
        THEN 'substring' ELSE 'missing' END AS match_kind
    FROM (SELECT *, unnest((SELECT list(table_name) FROM wanted)) AS table_name FROM listing)
    JOIN wanted USING (table_name)),
files AS (
    SELECT folder, table_name, if(match_kind = 'missing', NULL, file_name) AS file_name, match_kind,
        if(match_kind = 'missing', NULL, data_lines) AS data_lines
    FROM trials
    QUALIFY row_number() OVER (PARTITION BY folder, table_name
        ORDER BY match_kind = 'missing', list_position(aliases, stem), trials.file_name) = 1)"""

_RECORDS_CTES = rf"""{_FILES_CTES},
first_lines AS (
    SELECT folder, file_name, nullif(regexp_replace(line_text, '^\x{{FEFF}}', ''), '') AS header
    FROM export_lines WHERE line_no = 1),
headers AS (
    SELECT folder, table_name, file_name, coalesce([
        lower(replace(regexp_replace({strip_whitespace("n")}, '[ -]', '_', 'g'), '__', '_'))
        FOR n IN {_split("header")}], []) AS available
    FROM files LEFT JOIN first_lines USING (folder, file_name) WHERE file_name IS NOT NULL),
records AS (
    SELECT folder, table_name, line_no, available, {_split("line_text")} AS fields
    FROM export_lines JOIN headers USING (folder, file_name)
    WHERE line_no > 1 AND line_text <> '' AND len(fields) <= len(available)),
raw_orders AS (
    SELECT folder, line_no, {_text_field_sql("order_id")} AS order_id, {_text_field_sql("customer_id")} AS customer_id,
        if('order_status' IN available, {_text_field_sql("order_status")}, 'delivered') AS order_status,
        {_timestamp_field_sql("order_purchase_timestamp")}, {_timestamp_field_sql("order_approved_at")},
        {_timestamp_field_sql("order_delivered_timestamp")}, {_timestamp_field_sql("order_estimated_delivery_date")}
    FROM records WHERE table_name = 'orders'),
raw_payments AS (
    SELECT folder, {_text_field_sql("order_id")} AS order_id, 'payment_value' IN available AS has_amounts,
        {_text_field_sql("payment_value")} AS written,
        CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS amount
    FROM records WHERE table_name = 'payments'),
totals AS (
    SELECT folder, order_id, count(*) AS payment_rows,
        count(written) - count(amount) AS unreadable_values,
        if(bool_or(has_amounts), coalesce(sum(amount), 0), NULL) AS payment_value
    FROM raw_payments WHERE order_id IS NOT NULL GROUP BY 1, 2)"""

RESOLVE_EXPORT_FILES = f"WITH {_FILES_CTES} FROM files"

EXPORT_HEADER_CHECK = f"""
WITH {_RECORDS_CTES}
SELECT headers.*, list_sort([n FOR n IN expected IF NOT list_contains(available, n)]) AS missing
FROM headers JOIN wanted USING (table_name)"""

ORDERS_CSV_SCAN = f"WITH {_RECORDS_CTES} FROM raw_orders"

PAYMENTS_CSV_TOTALS = f"WITH {_RECORDS_CTES} FROM totals"

BUILD_DATASET_FROM_CSV = f"""
WITH {_RECORDS_CTES},
shops AS (
    SELECT folder, bool_or(table_name = 'order_items'
        AND list_has_all(available, ['order_id', 'product_id'])) AS linked
    FROM headers GROUP BY 1
    HAVING count(*) = 5 AND bool_or(table_name = 'orders' AND 'order_id' IN available)
        AND bool_or(table_name = 'products' AND 'product_id' IN available)),
units AS (
    SELECT folder, {_text_field_sql("order_id")} AS order_id, {_text_field_sql("product_id")} AS product_id,
        if('order_item_id' IN available, {_text_field_sql("order_item_id")}, product_id) AS marker
    FROM records WHERE table_name = 'order_items'),
catalogue AS (
    SELECT folder, {_text_field_sql("product_id")} AS product_id,
        if('product_category_name' IN available, {_text_field_sql("product_category_name")}, 'Otros')
            AS category
    FROM records WHERE table_name = 'products'),
addresses AS (
    SELECT folder, {_text_field_sql("customer_id")} AS customer_id, {_text_field_sql("customer_city")} AS customer_city,
        {_text_field_sql("customer_state")} AS customer_state,
        {_text_field_sql("customer_zip_code_prefix")} AS customer_zip_code_prefix
    FROM records WHERE table_name = 'customers'),
dominant AS (
    SELECT folder, order_id, category FROM units JOIN catalogue USING (folder, product_id)
    WHERE category IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY folder, order_id ORDER BY count(*) DESC, category) = 1),
cleared AS (
    SELECT * EXCLUDE (line_no) REPLACE (
        if(lower(order_status) = 'canceled', NULL, order_delivered_timestamp)
            AS order_delivered_timestamp)
    FROM raw_orders)
SELECT cleared.*, items, payment_value, if(linked, category, 'Otros') AS dominant_category,
    customer_city, customer_state, customer_zip_code_prefix,
    {days("order_purchase_timestamp", "order_delivered_timestamp")} AS delivery_lead_time_days,
    {days("order_estimated_delivery_date", "order_delivered_timestamp")} AS delay_vs_estimated_days,
    coalesce(delay_vs_estimated_days <= 0, false) AS on_time
FROM cleared JOIN shops USING (folder)
LEFT JOIN (SELECT folder, order_id, count(marker) AS items FROM units GROUP BY 1, 2)
    USING (folder, order_id)
LEFT JOIN totals USING (folder, order_id)
LEFT JOIN dominant USING (folder, order_id)
LEFT JOIN addresses USING (folder, customer_id)"""
