-- Monthly order totals beside monthly line revenue.
WITH sales AS (
    SELECT
        strftime(day, '%Y-%m') AS month,
        amount,
        (SELECT sum(quantity * unit_price::DECIMAL(24, 8)) FROM silver_order_items i
         WHERE i.order_id = o.order_id) AS revenue
    FROM dated_orders o
    WHERE status != 'CANCELLED'
)
SELECT
    month,
    sum(amount)::DOUBLE AS order_gmv,
    coalesce(sum(revenue), 0)::DOUBLE AS item_gmv,
    order_gmv / nullif(item_gmv, 0) AS gmv_ratio,
    count(*) - count(revenue) AS orders_without_items
FROM sales
GROUP BY month
