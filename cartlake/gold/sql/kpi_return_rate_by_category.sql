-- Distinct returns per distinct order of each category.
SELECT
    p.category_name,
    count(DISTINCT i.order_id) AS total_orders,
    count(DISTINCT r.return_id) AS return_count,
    round_even(10000 * return_count / nullif(total_orders, 0), 0) / 10000 AS return_rate,
    coalesce(return_rate > 0.15, false) AS high_risk
FROM order_items i
JOIN products p USING (product_id)
LEFT JOIN order_returns r USING (order_id)
WHERE p.category_name IS NOT NULL
GROUP BY p.category_name
