-- The clickstream features of the last snapshot, with their counts.
SELECT customer_id, session_count_7d, cart_adds, purchases, cart_abandonment_rate
FROM customer_facts
WHERE feature_date = '2024-12-01'
