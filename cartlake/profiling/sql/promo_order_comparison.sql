-- Mean and total amount with and without a promotion.
SELECT
    if(promo_id IS NULL, 'No promo', 'With promo') AS promo_group,
    avg(amount) AS avg_amount,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM dated_orders
GROUP BY promo_group
