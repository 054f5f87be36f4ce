-- The first batch and the number of deliveries of every key.
SELECT table_name, row_key, min(batch_id) AS batch_id, count(*) AS deliveries
FROM delivered_keys
GROUP BY table_name, row_key
