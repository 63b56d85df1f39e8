"""DuckDB reference queries for the late-delivery reports that do not need a fitted model."""

from __future__ import annotations

from orderlens.analytics.delay import CATEGORICAL, NUMERIC
from orderlens.plans.inputs_sql import (
    CANCELED,
    DELIVERED,
    FACT,
    LATE,
    MONTH,
    STATUS,
    days,
    safe_divide,
)

_INPUTS = f"""
        {days("order_purchase_timestamp", "order_estimated_delivery_date")}
            AS promised_lead_time_days,
        {days("order_purchase_timestamp", "order_approved_at")} * 24 AS time_to_approve_hours,
        items::DOUBLE AS items, payment_value::DOUBLE AS payment_value,
        (isodow(order_purchase_timestamp) - 1)::DOUBLE AS dow,
        hour(order_purchase_timestamp)::DOUBLE AS hour, dominant_category, customer_state"""

_FEATURES = f"""{FACT},
features AS (
    SELECT order_id, order_purchase_timestamp, {MONTH} AS month, {LATE}::INT AS late, {_INPUTS}
    FROM fact WHERE {DELIVERED})"""

_FOLDS = f"""{_FEATURES},
starts AS (
    SELECT fold, n - (3 - fold) * (n // 4) AS start, n // 4 AS size
    FROM (SELECT unnest([0, 1, 2]) AS fold, (SELECT count(*) FROM features) AS n)),
placed AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY order_purchase_timestamp, order_id NULLS FIRST, late, promised_lead_time_days,
            time_to_approve_hours NULLS FIRST, items NULLS FIRST, payment_value NULLS FIRST,
            dominant_category NULLS FIRST, customer_state NULLS FIRST) - 1 AS position
    FROM features),
training AS (SELECT placed.*, fold FROM placed JOIN starts ON position < start),
tested AS (
    SELECT placed.*, fold FROM placed
    JOIN starts ON position >= start AND position < start + size)"""

_SCORED = f"""
scored AS (
    SELECT carrier, late_risk AS score, {LATE} AS late
    FROM carrier_quotes JOIN shop_orders USING (order_id)
    WHERE NOT isnan(late_risk) AND {DELIVERED}),
steps AS (SELECT step::INT AS step, step / 20 AS threshold FROM range(1, 20) numbers(step))"""

_OUTCOMES = f"""
    count(*) FILTER (NOT alert AND NOT late) AS tn, count(*) FILTER (alert AND NOT late) AS fp,
    count(*) FILTER (NOT alert AND late) AS fn, count(*) FILTER (alert AND late) AS tp,
    coalesce({safe_divide("tp", "tp + fp")}, 0) AS precision,
    coalesce({safe_divide("tp", "tp + fn")}, 0) AS recall,
    coalesce({safe_divide("2 * tp", "2 * tp + fp + fn")}, 0) AS f1"""

DELAY_FEATURES = f"WITH {_FEATURES} FROM features"

DELAY_TIME_FOLDS = f"""
WITH {_FOLDS}
SELECT position, placed.order_id, placed.order_purchase_timestamp, placed.late,
    coalesce(fold, -1) AS fold
FROM placed LEFT JOIN tested USING (position)"""

DELAY_SCALED_FEATURES = f"""
WITH {_FOLDS},
known AS (FROM training UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NUMERIC)}))),
medians AS (SELECT fold, feature, median(x) AS fill FROM known GROUP BY ALL),
scalings AS (
    SELECT fold, feature, fill, avg(coalesce(x, fill)) AS center,
        if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill))) AS spread
    FROM known JOIN medians USING (fold, feature) GROUP BY ALL),
scaled AS (
    SELECT position, fold, feature, (coalesce(x, fill) - center) / spread AS z
    FROM (FROM tested UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NUMERIC)})))
    JOIN scalings USING (fold, feature))
SELECT position, fold,
    {", ".join(f"max(z) FILTER (feature = {name!r}) AS {name}" for name in NUMERIC)}
FROM scaled GROUP BY ALL"""

DELAY_ONE_HOT = f"""
WITH {_FOLDS},
levels AS (
    SELECT fold, feature, level, count(*) OVER (PARTITION BY fold) AS width,
        row_number() OVER (PARTITION BY fold ORDER BY feature DESC, level) - 1 AS slot,
        first(level) OVER (PARTITION BY fold, feature ORDER BY count(*) DESC, level) AS fill
    FROM training UNPIVOT (level FOR feature IN (dominant_category, customer_state))
    GROUP BY fold, feature, level),
active AS (
    SELECT position, list(slot::INT ORDER BY slot) AS slots
    FROM (FROM tested UNPIVOT INCLUDE NULLS (x FOR feature IN (dominant_category, customer_state)))
    JOIN levels USING (fold, feature) WHERE coalesce(x, fill) = level GROUP BY 1)
SELECT position, fold, coalesce(width, 0)::INT AS width, coalesce(slots, []) AS active_slots
FROM tested LEFT JOIN active USING (position)
LEFT JOIN (SELECT DISTINCT fold, width FROM levels) USING (fold)"""

DELAY_FEATURE_DRIFT = f"""
WITH {_FOLDS},
sides AS (
    SELECT fold::TEXT AS scope, true AS trains, * FROM training
    UNION ALL BY NAME SELECT fold::TEXT AS scope, false AS trains, * FROM tested
    UNION ALL BY NAME SELECT 'open' AS scope, true AS trains, * FROM features
    UNION ALL BY NAME SELECT 'open' AS scope, false AS trains, {_INPUTS} FROM fact
    WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
        AND order_delivered_timestamp IS NULL
        AND {STATUS} IS DISTINCT FROM 'delivered' AND NOT {CANCELED}),
entries AS (
    SELECT scope, trains, feature, x, NULL::TEXT AS level
    FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NUMERIC)}))
    UNION ALL SELECT scope, trains, feature, NULL, level
    FROM sides UNPIVOT INCLUDE NULLS (level FOR feature IN ({", ".join(CATEGORICAL)}))),
shares AS (
    SELECT scope, feature, x, count(*) FILTER (trains) AS a, count(*) FILTER (NOT trains) AS b,
        {safe_divide("a", "sum(a) OVER g")} AS p, {safe_divide("b", "sum(b) OVER g")} AS q
    FROM entries WHERE x IS NOT NULL OR level IS NOT NULL
    GROUP BY scope, feature, x, level WINDOW g AS (PARTITION BY scope, feature)),
distances AS (
    SELECT scope, feature, if(count(x) > 0, max(abs(gap)), sum(abs(p - q)) / 2) AS distance,
        sum(q * coalesce(is_outside, p = 0)::INT) AS unseen_share
    FROM (SELECT *, sum(p - q) OVER (g ORDER BY x) AS gap,
            x < min(x) FILTER (a > 0) OVER g OR x > max(x) FILTER (a > 0) OVER g AS is_outside
        FROM shares WINDOW g AS (PARTITION BY scope, feature))
    GROUP BY scope, feature)
SELECT scope, feature, count(*) FILTER (trains) AS train_rows,
    count(*) FILTER (NOT trains) AS scored_rows,
    count(*) FILTER (trains AND x IS NULL AND level IS NULL) AS train_nulls,
    count(*) FILTER (NOT trains AND x IS NULL AND level IS NULL) AS scored_nulls,
    any_value(distance) AS distance, any_value(unseen_share) AS unseen_share
FROM unnest(['0', '1', '2', 'open']) scopes(scope)
CROSS JOIN unnest({[*NUMERIC, *CATEGORICAL]}) names(feature)
LEFT JOIN entries USING (scope, feature) LEFT JOIN distances USING (scope, feature)
GROUP BY scope, feature"""

LATE_RATE_DRIVERS = f"""
WITH {_FEATURES},
levels AS (
    SELECT late,
        unnest(['dominant_category', 'customer_state', 'dow', 'hour', 'promised_days']) AS feature,
        unnest([dominant_category, customer_state, dow::INT::TEXT, hour::INT::TEXT,
            floor(promised_lead_time_days)::BIGINT::TEXT]) AS level
    FROM features)
SELECT feature, level, count(*) AS order_rows, sum(late)::BIGINT AS late_rows,
    avg(late) AS late_rate, {safe_divide("avg(late)", "SELECT avg(late) FROM features")} AS lift
FROM levels GROUP BY feature, level"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED},
sweep AS (
    SELECT step, threshold, {_OUTCOMES}
    FROM (SELECT *, score >= threshold AS alert FROM steps LEFT JOIN scored ON true)
    GROUP BY step, threshold)
SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS is_best FROM sweep"""

CONFUSION_MATRICES = f"""
WITH {_SCORED},
trials AS (
    SELECT *, unnest((SELECT list(threshold) || [NULL] FROM steps)) AS threshold FROM scored),
sweep AS (
    SELECT carrier, threshold, {_OUTCOMES}
    FROM (SELECT *, coalesce(score >= threshold, false) AS alert FROM trials)
    GROUP BY carrier, threshold)
SELECT carrier, 'never_late' AS policy, * EXCLUDE (carrier) FROM sweep WHERE threshold IS NULL
UNION ALL SELECT carrier, 'at_50', * EXCLUDE (carrier) FROM sweep WHERE threshold = 0.5
UNION ALL SELECT carrier, 'best', * EXCLUDE (carrier) FROM sweep WHERE threshold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY f1 DESC, threshold) = 1"""

ROC_PR_CURVES = f"""
WITH {_SCORED}
SELECT DISTINCT score, count(*) FILTER (late) OVER w AS tp, count(*) FILTER (NOT late) OVER w AS fp,
    {safe_divide("fp", "count(*) FILTER (NOT late) OVER ()")} AS fpr,
    {safe_divide("tp", "count(*) FILTER (late) OVER ()")} AS recall, tp / (tp + fp) AS precision
FROM scored WINDOW w AS (ORDER BY score DESC)"""

RANKING_QUALITY = f"""
WITH {_SCORED},
grouped AS (
    SELECT false AS is_total, * FROM scored UNION ALL SELECT true, NULL, score, late FROM scored),
ranked AS (
    SELECT *, avg(late::INT) OVER (g ORDER BY score DESC) AS precision_here,
        (rank() OVER (g ORDER BY score) + count(*) OVER (g ORDER BY score)) / 2 AS mid_rank
    FROM grouped WINDOW g AS (PARTITION BY is_total, carrier)
    UNION ALL BY NAME SELECT true AS is_total)
SELECT is_total, carrier, count(score) AS scored_rows, count(*) FILTER (late) AS positives,
    (sum(mid_rank) FILTER (late) - positives * (positives + 1) / 2)
        / nullif(positives * (scored_rows - positives), 0) AS roc_auc,
    coalesce(avg(precision_here) FILTER (late), 0) AS avg_precision
FROM ranked GROUP BY is_total, carrier"""
