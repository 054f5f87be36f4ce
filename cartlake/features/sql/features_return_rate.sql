-- The return feature of the last snapshot, with its two counts.
SELECT customer_id, return_count, total_orders, return_rate
FROM customer_facts
WHERE feature_date = '2024-12-01'
