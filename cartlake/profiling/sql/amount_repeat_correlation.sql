-- Pearson's correlation of an order's amount with its customer having several orders.
WITH flagged AS (
    SELECT
        total_amount,
        customer_id IS NOT NULL AND count(order_id) OVER (PARTITION BY customer_id) > 1 AS repeats
    FROM silver_orders
)
SELECT
    count(total_amount) AS pair_count,
    nullif(corr(total_amount, repeats::INT), 'NaN') AS correlation
FROM flagged
