-- Every pair of a dated order row that is not cancelled and one of its line rows.
SELECT
    o.order_date,
    greatest(o.batch_id, i.batch_id) AS known_with,
    i.quantity * i.unit_price::DECIMAL(24, 8) AS worth
FROM silver_orders o
JOIN silver_order_items i USING (order_id)
WHERE o.status != 'CANCELLED' AND o.order_date IS NOT NULL
