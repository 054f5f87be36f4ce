-- Mean amount and distinct orders per segment, without cancelled orders.
SELECT
    segment,
    round_even((100 * sum(amount))::DOUBLE / count(amount), 0) / 100 AS aov,
    count(DISTINCT order_id) AS order_count
FROM dated_orders
JOIN silver_customers USING (customer_id)
WHERE status != 'CANCELLED' AND segment IS NOT NULL
GROUP BY segment
