-- Every positive stock quantity beside the quartiles and the fences.
SELECT
    stock_qty,
    quantile_cont(stock_qty, 0.25) OVER () AS q1,
    quantile_cont(stock_qty, 0.5) OVER () AS median,
    quantile_cont(stock_qty, 0.75) OVER () AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM inventory
WHERE stock_qty > 0
