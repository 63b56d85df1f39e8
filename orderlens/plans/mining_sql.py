"""DuckDB reference queries for the market basket, cohort and ABC classification reports."""

from __future__ import annotations

from orderlens.plans.inputs_sql import VALID_ROWS, days, safe_divide, strip_whitespace

_CATEGORY = strip_whitespace("dominant_category")


def abc_classes_cte(group_key: str) -> str:
    """Build the `classes` CTE, which assigns an ABC class to each `group_key` value in `valid`."""
    return f"""
    classes AS (
        SELECT member, row_number() OVER w AS gmv_rank, amount::DOUBLE AS gmv,
            {safe_divide("amount", "total")} AS gmv_share,
            {safe_divide("sum(amount) OVER w", "total")} AS gmv_share_cum,
            CASE WHEN total = 0 THEN 'NA' WHEN sum(amount) OVER w * 100 <= total * 80 THEN 'A'
                WHEN sum(amount) OVER w * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
        FROM (
            SELECT {group_key} AS member, sum(payment_value) AS amount, sum(amount) OVER () AS total
            FROM valid WHERE payment_value >= 0 AND member IS NOT NULL GROUP BY 1)
        WINDOW w AS (ORDER BY amount DESC, member))"""


# Computes item support counts and association rules. Requires a `members (basket, item)` CTE.
_RULES = """
supports AS (
    SELECT item, count(*) AS n, (SELECT count(DISTINCT basket) FROM members) AS total
    FROM members GROUP BY item),
pairs AS (
    SELECT a.item AS antecedent, b.item AS consequent, count(*) AS together
    FROM members a JOIN members b ON a.basket = b.basket AND a.item <> b.item GROUP BY ALL),
rules AS (
    SELECT pairs.*, a.total, a.n AS n_antecedent, c.n AS n_consequent,
        together / a.total AS support,
        together / a.n AS confidence, together * a.total / (a.n * c.n) AS lift
    FROM pairs JOIN supports a ON a.item = antecedent JOIN supports c ON c.item = consequent)"""

_CATEGORY_BASKETS = f"""{VALID_ROWS},
members AS (
    SELECT DISTINCT customer_id AS basket, {_CATEGORY} AS item FROM valid
    WHERE customer_id IS NOT NULL AND dominant_category IS NOT NULL),
{_RULES}"""

_PRODUCT_BASKETS = f"""
members AS (
    SELECT DISTINCT order_id AS basket, product_id AS item FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
{_RULES}"""

_COHORTS = f"""{VALID_ROWS},
activity AS (
    SELECT customer_id, cohort_month, payment_value,
        date_diff('month', cohort_month, month)::INT AS period_index
    FROM valid JOIN buyers USING (customer_id) WHERE period_index <= 12),
periods AS (
    SELECT cohort_month, period_index, count(DISTINCT customer_id) AS customers, cohort_size,
        customers / cohort_size AS retention_rate, sum(payment_value) AS amount
    FROM activity
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM buyers GROUP BY 1) USING (cohort_month)
    GROUP BY cohort_month, period_index, cohort_size)"""

CUSTOMER_BASKETS = f"""
WITH {_CATEGORY_BASKETS}
SELECT basket AS customer_id, list(item ORDER BY item) AS categories, count(*)::INT AS basket_size
FROM members GROUP BY 1"""

CATEGORY_SUPPORT = f"""
WITH {_CATEGORY_BASKETS}
SELECT item AS category, n AS customers, total AS n_customers_total, n / total AS support
FROM supports"""

ASSOCIATION_RULES = f"""
WITH {_CATEGORY_BASKETS}
SELECT antecedent, consequent, support, confidence, lift,
    n_antecedent / total AS support_antecedent, n_consequent / total AS support_consequent,
    total AS n_customers_total, together AS n_customers_both
FROM rules WHERE together * 200 >= total"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE {_CATEGORY_BASKETS},
common AS (FROM members JOIN supports USING (item) WHERE n * 200 >= total),
subsets AS (
    SELECT basket, total, [item] AS categories FROM common
    UNION ALL
    SELECT basket, common.total, categories || [item] FROM subsets JOIN common USING (basket)
    WHERE item > categories[-1] AND len(categories) < 4)
SELECT categories, len(categories)::INT AS set_size, count(*) AS customers,
    count(*) / total AS support
FROM subsets WHERE len(categories) > 1 GROUP BY categories, total HAVING count(*) * 200 >= total"""

_OFFERS = """
SELECT held.basket AS customer_id, antecedent, consequent, confidence, lift
FROM members held JOIN rules ON held.item = antecedent
ANTI JOIN members bought ON bought.basket = held.basket AND bought.item = consequent
WHERE together * 200 >= total AND lift > 1
QUALIFY row_number() OVER (
    PARTITION BY held.basket ORDER BY confidence DESC, lift DESC, consequent, antecedent) = 1"""

CROSS_SELL_OFFERS = f"WITH {_CATEGORY_BASKETS} {_OFFERS}"

CROSS_SELL_BACKTEST = f"""
WITH {VALID_ROWS},
purchases AS (
    SELECT DISTINCT customer_id AS basket, {_CATEGORY} AS item, order_purchase_timestamp
        > (SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY FROM valid) AS is_later
    FROM valid WHERE customer_id IS NOT NULL AND dominant_category IS NOT NULL),
members AS (SELECT basket, item FROM purchases WHERE NOT is_later),
{_RULES},
by_rules AS (SELECT customer_id, consequent AS category FROM ({_OFFERS})),
by_popularity AS (
    SELECT customer_id, first(item ORDER BY n DESC, item) AS category FROM by_rules, supports
    WHERE NOT EXISTS (FROM members WHERE basket = customer_id AND members.item = supports.item)
    GROUP BY 1),
outcomes AS (
    SELECT policy, category, later IS NOT NULL AS returned, list_contains(later, category) AS hit
    FROM (SELECT 'rules' AS policy, * FROM by_rules
        UNION ALL SELECT 'popular', * FROM by_popularity)
    LEFT JOIN (SELECT basket, list(item) AS later FROM purchases WHERE is_later GROUP BY 1)
        ON basket = customer_id)
SELECT policy, category, count(returned) AS offers,
    count(*) FILTER (returned) AS returning_customers, count(*) FILTER (hit) AS hits,
    {safe_divide("hits", "returning_customers")} AS hit_rate
FROM (FROM outcomes UNION ALL SELECT * REPLACE (NULL AS category) FROM outcomes
    UNION ALL SELECT unnest(['rules', 'popular']), NULL, NULL, NULL)
GROUP BY policy, category"""

CATEGORY_SEQUENCES = f"""
WITH {VALID_ROWS},
purchases AS (
    SELECT customer_id, order_id, {_CATEGORY} AS to_category,
        min(order_purchase_timestamp) AS bought
    FROM valid WHERE customer_id IS NOT NULL AND dominant_category IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(to_category) OVER w AS from_category,
        {days("lag(bought) OVER w", "bought")} AS gap
    FROM purchases WINDOW w AS (PARTITION BY customer_id ORDER BY bought, order_id))
SELECT from_category, to_category, count(*) AS transitions,
    count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability,
    avg(gap) AS mean_gap_days
FROM steps WHERE from_category IS NOT NULL GROUP BY 1, 2"""

PRODUCT_PAIR_RULES = f"""
WITH {_PRODUCT_BASKETS}
SELECT antecedent, consequent, together AS n_orders_both, support, confidence, lift
FROM rules WHERE together >= 3"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_PRODUCT_BASKETS},
links AS MATERIALIZED (
    FROM rules WHERE together >= 3 AND together * 20 >= greatest(n_antecedent, n_consequent)),
reach AS (
    SELECT item AS product_id, item AS reached FROM supports
    UNION SELECT product_id, consequent FROM reach JOIN links ON reached = antecedent)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

COHORT_RETENTION = f"WITH {_COHORTS} SELECT * EXCLUDE (amount) FROM periods"

COHORT_MATRIX = f"""
WITH {_COHORTS}
SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_label,
    {", ".join(f"max(retention_rate) FILTER (period_index = {p}) AS p{p}" for p in range(13))}
FROM periods GROUP BY 1"""

COHORT_REVENUE = f"""
WITH {_COHORTS}
SELECT cohort_month, period_index, cohort_size, amount::DOUBLE AS gmv,
    (sum(amount) OVER (PARTITION BY cohort_month ORDER BY period_index))::DOUBLE / cohort_size
        AS cum_gmv_per_customer
FROM periods"""

RETENTION_BY_FIRST_DELIVERY = f"""
WITH {_COHORTS},
first_orders AS (
    SELECT customer_id, first(order_id ORDER BY order_purchase_timestamp, order_id) AS order_id,
        date_diff('month', min(month), max(max(month)) OVER ()) AS months_known
    FROM valid WHERE customer_id IS NOT NULL GROUP BY 1),
experiences AS (
    SELECT customer_id, months_known,
        CASE WHEN max(delay_vs_estimated_days) > 0 THEN 'late'
            WHEN count(delay_vs_estimated_days) > 0 THEN 'on_time'
            ELSE 'unknown' END AS first_delivery
    FROM first_orders JOIN valid USING (customer_id, order_id) GROUP BY 1, 2),
active AS (
    SELECT first_delivery, period_index, count(DISTINCT customer_id) AS customers
    FROM activity JOIN experiences USING (customer_id) GROUP BY ALL)
SELECT first_delivery, period_index, customers, count(*) AS eligible_customers,
    customers / count(*) AS retention_rate
FROM active JOIN experiences USING (first_delivery) WHERE period_index <= months_known
GROUP BY 1, 2, 3"""

_CATEGORY_OR_DEFAULT = f"coalesce({_CATEGORY}, 'Otros')"

ABC_CATEGORIES = f"""
WITH {VALID_ROWS}, {abc_classes_cte(_CATEGORY_OR_DEFAULT)}
SELECT member AS dominant_category, * EXCLUDE (member, gmv_rank) FROM classes"""

ABC_CUSTOMERS = f"""
WITH {VALID_ROWS}, {abc_classes_cte("customer_id")}
SELECT * RENAME (member AS customer_id) FROM classes"""

CATEGORY_SCORECARD = f"""
WITH {VALID_ROWS}, {abc_classes_cte(_CATEGORY_OR_DEFAULT)},
labelled AS (
    SELECT *, {_CATEGORY_OR_DEFAULT} AS category,
        count(DISTINCT order_id) OVER (PARTITION BY category, customer_id) AS own_orders
    FROM valid)
SELECT category, gmv, abc_class, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    {safe_divide("count(DISTINCT customer_id) FILTER (own_orders >= 2)", "customers")} AS repeat_share,
    avg(canceled::INT) AS cancel_rate, avg(on_time::INT) AS on_time_rate,
    quantile_cont(lead_time, 0.95) AS lead_time_p95
FROM labelled LEFT JOIN classes ON member = category GROUP BY 1, 2, 3"""
