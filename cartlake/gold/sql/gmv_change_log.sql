-- What each batch adds to each day, and the day's total after it.
SELECT
    known_with AS batch_id,
    order_date,
    sum(worth)::DOUBLE AS gmv_added,
    (sum(sum(worth)) OVER (PARTITION BY order_date ORDER BY known_with))::DOUBLE AS gmv
FROM sold_lines
GROUP BY known_with, order_date
