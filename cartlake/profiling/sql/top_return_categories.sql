-- The eight categories whose orders have the most return rows.
SELECT
    category_name,
    count(*) AS return_count,
    (row_number() OVER (ORDER BY count(*) DESC, category_name))::INT AS position
FROM order_returns
JOIN (SELECT DISTINCT order_id, category_name FROM order_items JOIN products USING (product_id))
    USING (order_id)
WHERE category_name IS NOT NULL
GROUP BY category_name
QUALIFY position <= 8
