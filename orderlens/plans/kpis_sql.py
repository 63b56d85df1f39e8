"""DuckDB reference queries for the demand, logistics and customer KPI reports."""

from __future__ import annotations

from orderlens.plans.inputs_sql import CANCELED, STATUS, VALID_ROWS, days, safe_divide

# Builds a 30-bin histogram per measure. Requires a `measured (measure, v)` CTE.
_BINNED = """
extents AS (
    SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM measured WHERE v IS NOT NULL GROUP BY 1),
bins AS (
    SELECT measure, bin, low + bin * ((high - low) / 30) AS bin_start,
        if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS bin_end
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM extents)),
binned AS (
    SELECT bins.*, count(v) AS n
    FROM bins LEFT JOIN measured
        ON bins.measure = measured.measure AND v >= bin_start AND (v < bin_end OR bin = 29)
    GROUP BY ALL)"""

MONTHLY_ORDER_TREND = f"""
WITH {VALID_ROWS}
SELECT month, orders, avg(orders) OVER (ORDER BY month ROWS 2 PRECEDING) AS trend_3m,
    100 * (orders / lag(orders) OVER (ORDER BY month) - 1) AS growth_pct
FROM (SELECT month, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1)"""

CATEGORY_PARETO = f"""
WITH {VALID_ROWS},
categories AS (
    SELECT dominant_category AS category, sum(payment_value) AS amount
    FROM valid WHERE dominant_category IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER w)::INT AS gmv_rank, category, amount::DOUBLE AS gmv,
    {safe_divide("amount", "sum(amount) OVER ()")} AS gmv_share,
    {safe_divide("sum(amount) OVER w", "sum(amount) OVER ()")} AS gmv_share_cum
FROM categories WINDOW w AS (ORDER BY amount DESC, category) QUALIFY gmv_rank <= 10"""

DELIVERY_HISTOGRAMS = f"""
WITH {VALID_ROWS},
measured AS (
    SELECT 'lead_time' AS measure, lead_time AS v FROM valid
    UNION ALL SELECT 'delay', delay_vs_estimated_days FROM valid),
{_BINNED}
SELECT measure, bin, bin_start, bin_end, n AS order_rows FROM binned"""

ON_TIME_BY_MONTH = f"""
WITH {VALID_ROWS}
SELECT month, count(*) AS order_rows, count(*) FILTER (on_time) AS on_time_rows,
    avg(on_time::INT) AS on_time_rate
FROM valid GROUP BY 1"""

ORDERS_PER_CUSTOMER_HISTOGRAM = f"""
WITH {VALID_ROWS}
SELECT n::INT AS order_count, count(customer_id) AS customers
FROM range(1, 7) counts(n) LEFT JOIN buyers ON least(orders, 6) = n GROUP BY 1"""

CUSTOMER_GMV_HISTOGRAM = f"""
WITH {VALID_ROWS},
measured AS (
    SELECT 'gmv' AS measure,
        least(gmv::DOUBLE, (SELECT quantile_cont(gmv::DOUBLE, 0.99) FROM buyers)) AS v
    FROM buyers),
{_BINNED}
SELECT bin, bin_start, bin_end, n AS customers FROM binned"""

CUSTOMER_CONCENTRATION = f"""
WITH {VALID_ROWS},
placed AS (
    SELECT gmv, if(row_number() OVER (ORDER BY gmv DESC) <= (count(*) OVER () + 4) // 5,
        'top20', 'rest') AS segment
    FROM buyers),
segments AS (
    SELECT segment, count(gmv) AS customers, coalesce(sum(gmv), 0) AS amount
    FROM (VALUES ('top20'), ('rest')) names(segment) LEFT JOIN placed USING (segment) GROUP BY 1)
SELECT segment, customers, amount::DOUBLE AS gmv,
    {safe_divide("amount", "greatest(sum(amount) OVER (), 0)")} AS gmv_share
FROM segments"""

DELIVERY_STATS_BY_STATE = f"""
WITH {VALID_ROWS}
SELECT customer_state, count(*) AS order_rows, avg(lead_time) AS lead_time_mean,
    quantile_cont(lead_time, 0.95) AS lead_time_p95, avg(delay_vs_estimated_days) AS delay_mean,
    avg((delay_vs_estimated_days > 0)::INT) AS late_share, avg(on_time::INT) AS on_time_rate
FROM valid GROUP BY 1"""

KPI_DRILLDOWN = f"""
WITH {VALID_ROWS}
SELECT grouping(month) = 0 AS by_month, grouping(dominant_category) = 0 AS by_category,
    grouping(customer_state) = 0 AS by_state, month, dominant_category AS category, customer_state,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    sum(payment_value)::DOUBLE AS gmv, gmv / orders AS mean_ticket,
    avg(canceled::INT) AS cancel_rate, avg(on_time::INT) AS on_time_rate
FROM valid GROUP BY CUBE (month, dominant_category, customer_state) HAVING count(*) > 0"""

DAILY_ORDER_BACKLOG = f"""
WITH kept AS (
    SELECT order_purchase_timestamp AS bought, order_delivered_timestamp AS arrived,
        order_estimated_delivery_date AS promised
    FROM shop_orders
    WHERE bought IS NOT NULL AND NOT {CANCELED}
        AND if(arrived IS NULL, {STATUS} IS DISTINCT FROM 'delivered', arrived >= bought)),
calendar AS (
    SELECT unnest(generate_series(
        min(bought)::DATE, max(greatest(bought, arrived))::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM kept),
states AS (
    SELECT *, (day + 1)::TIMESTAMP AS midnight,
        bought < midnight AND coalesce(arrived >= midnight, true) AS is_open
    FROM calendar, kept)
SELECT day, count(*) FILTER (bought::DATE = day) AS placed_rows,
    count(*) FILTER (arrived::DATE = day) AS delivered_rows, count(*) FILTER (is_open) AS open_rows,
    count(*) FILTER (is_open AND promised < midnight) AS overdue_rows,
    avg({days("bought", "midnight")}) FILTER (is_open) AS mean_age_days
FROM states GROUP BY day"""
