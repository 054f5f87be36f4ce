-- Stock figures per category over all pairs of a stock record and a product row.
SELECT
    category_name,
    avg(stock_qty) AS avg_stock,
    count(*) FILTER (is_writeoff) AS writeoff_count,
    count(*) AS total_skus
FROM silver_inventory
JOIN products USING (product_id)
GROUP BY category_name
