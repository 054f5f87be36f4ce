-- Mean order amount per segment, cancelled orders included.
SELECT segment, avg(total_amount) AS avg_order_value
FROM silver_orders
JOIN silver_customers USING (customer_id)
WHERE segment IS NOT NULL
GROUP BY segment
