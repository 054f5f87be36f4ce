-- Mean stock value per product.
SELECT
    product_id,
    avg(stock_qty * price) AS avg_inventory_value,
    coalesce(avg_inventory_value > 0, false) AS is_dead_stock
FROM silver_inventory
LEFT JOIN silver_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
