"""DuckDB SQL equivalent of the payment reconciliation job's result."""

PAYMENT_RECONCILIATION_JOB = """
WITH listed AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY 1),
sold AS (
    SELECT order_id, count(*) AS n, sum(coalesce(price, 0) + coalesce(shipping_charges, 0)) AS cost,
        bool_or(price IS NULL OR shipping_charges IS NULL) AS lacks
    FROM order_items GROUP BY 1),
settled AS (
    SELECT order_id, count(*) AS n, sum(payment_value) FILTER (payment_value > 0) AS received,
        -sum(payment_value) FILTER (payment_value < 0) AS returned,
        bool_or(payment_value IS NULL) AS lacks
    FROM order_payments GROUP BY 1)
SELECT order_id, coalesce(listed.n, 0) AS order_rows, coalesce(sold.n, 0) AS item_rows,
    coalesce(settled.n, 0) AS payment_rows, coalesce(cost, 0)::DECIMAL(18, 2) AS billed,
    coalesce(received, 0)::DECIMAL(18, 2) AS paid,
    coalesce(returned, 0)::DECIMAL(18, 2) AS refunded,
    (paid - billed)::DECIMAL(18, 2) AS difference,
    CASE WHEN order_rows = 0 THEN 'unknown_order' WHEN item_rows = 0 THEN 'no_items'
        WHEN payment_rows = 0 THEN 'no_payment'
        WHEN sold.lacks OR settled.lacks THEN 'amount_missing'
        WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid'
        ELSE 'matched' END AS outcome
FROM listed FULL JOIN sold USING (order_id) FULL JOIN settled USING (order_id)
WHERE order_id IS NOT NULL"""
