-- The stock quantities beyond the fences.
SELECT stock_qty, count(*) AS row_count
FROM fenced_stock
WHERE stock_qty < lower_fence OR stock_qty > upper_fence
GROUP BY stock_qty
