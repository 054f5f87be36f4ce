-- Lifetime value and tier of every customer.
SELECT
    customer_id,
    segment,
    city,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DOUBLE AS lifetime_value,
    avg(amount) AS avg_order_value,
    if(lifetime_value > 5000, 'High', if(lifetime_value > 1000, 'Mid', 'Low')) AS ltv_tier
FROM silver_customers
LEFT JOIN dated_orders USING (customer_id)
GROUP BY customer_id, segment, city
