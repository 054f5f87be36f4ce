-- Every customer's number of order rows, null without any.
SELECT c.customer_id, if(count(o.customer_id) > 0, count(order_id), NULL) AS order_count
FROM silver_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
