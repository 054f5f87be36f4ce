-- Every order as it was last delivered.
SELECT * EXCLUDE (recency) FROM ranked_orders WHERE recency = 1 AND order_id IS NOT NULL
