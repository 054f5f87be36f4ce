-- Cleaned orders, each with its place among the deliveries of its id, latest first.
SELECT
    order_id,
    customer_id,
    order_date,
    CASE
        WHEN status IN ('placed', 'Placed', 'order_placed', 'new', 'PLACED', 'pending')
            THEN 'PLACED'
        WHEN status IN ('shipped', 'Shipped', 'dispatched', 'in_transit', 'SHIPPED',
                        'out_for_delivery')
            THEN 'SHIPPED'
        WHEN status IN ('cancelled', 'Canceled', 'CANCELLED', 'cancel', 'void', 'VOID')
            THEN 'CANCELLED'
        ELSE 'UNKNOWN'
    END AS status,
    try_cast(regexp_extract(
        replace(total_amount, ',', ''),
        '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1
    ) AS DOUBLE) AS total_amount,
    ship_date,
    promo_id,
    ship_date IS NULL AS has_missing_ship_date,
    batch_id,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_id DESC, customer_id, order_date, o.status, o.total_amount, ship_date,
            promo_id
    ) AS recency
FROM shop_orders o
