-- The box plot of the positive stock quantities.
SELECT
    count(*) AS value_count,
    min(s.q1) AS q1,
    min(s.median) AS median,
    min(s.q3) AS q3,
    least(min(stock_qty) FILTER (stock_qty >= lower_fence), min(s.q1)) AS lower_whisker,
    greatest(max(stock_qty) FILTER (stock_qty <= upper_fence), min(s.q3)) AS upper_whisker,
    count(*) FILTER (stock_qty < lower_fence OR stock_qty > upper_fence) AS outlier_count
FROM fenced_stock s
