-- Events and cart value per day and type.
SELECT
    event_timestamp::DATE AS event_date,
    event_type,
    count(*) AS event_count,
    sum(cart_value) AS cart_value_sum
FROM silver_clickstream
WHERE event_timestamp IS NOT NULL
GROUP BY event_date, event_type
