-- Line revenue per order date.
SELECT order_date, sum(worth)::DOUBLE AS gmv FROM sold_lines GROUP BY order_date
