-- Cart adds, purchases and abandonment per customer over all events.
SELECT
    customer_id,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    if(cart_adds > purchases, (cart_adds - purchases) / cart_adds, 0) AS cart_abandonment_rate
FROM clickstream_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING cart_adds + purchases > 0
