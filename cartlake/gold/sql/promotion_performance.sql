-- Orders, revenue and out-of-period use of each promotion.
WITH campaigns AS (
    SELECT DISTINCT ON (promo_id) * FROM promotions
    WHERE promo_id IS NOT NULL ORDER BY start_date, end_date, discount_pct
)
SELECT
    c.promo_id,
    try_cast(regexp_extract(
        replace(c.discount_pct, '%', ''),
        '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1
    ) AS DOUBLE) AS discount_pct,
    count(o.promo_id) AS order_rows,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(*) FILTER (
        day < try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE)
        OR day > try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE)
    ) AS outside_period_rows
FROM campaigns c
LEFT JOIN dated_orders o ON o.promo_id = c.promo_id AND o.status != 'CANCELLED'
GROUP BY c.promo_id, c.discount_pct
