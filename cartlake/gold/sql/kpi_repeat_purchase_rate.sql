-- The share of ordering customers with at least two order rows.
SELECT
    'repeat_purchase_rate' AS metric,
    round_even(10000 * count(*) FILTER (placed >= 2) / nullif(count(*), 0), 0) / 10000 AS value
FROM (
    SELECT count(order_id) AS placed FROM shop_orders
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
