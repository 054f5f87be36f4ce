-- Line revenue per order date, from first deliveries only.
WITH first_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders
    ORDER BY batch_id, customer_id, order_date, status, total_amount, ship_date, promo_id
),
first_lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items
    ORDER BY batch_id, order_id, product_id, quantity, unit_price
)
SELECT order_date, sum(coalesce(quantity, 0) * if(NOT isnan(unit_price), unit_price, 0)) AS gmv
FROM first_orders
JOIN first_lines USING (order_id)
WHERE order_date IS NOT NULL
  AND coalesce(status, '') NOT IN ('cancelled', 'Canceled', 'CANCELLED', 'cancel', 'void', 'VOID')
GROUP BY order_date
