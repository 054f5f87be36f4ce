-- Monthly figures of the orders that are not cancelled.
SELECT
    strftime(day, '%Y-%m') AS month,
    sum(amount)::DOUBLE AS gmv,
    count(DISTINCT order_id) AS order_count,
    avg(amount) AS aov,
    count(DISTINCT customer_id) AS active_customers
FROM dated_orders
WHERE status != 'CANCELLED'
GROUP BY month
