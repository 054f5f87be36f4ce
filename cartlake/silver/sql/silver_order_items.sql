-- Order lines with filled quantities and prices.
SELECT
    order_item_id,
    order_id,
    product_id,
    coalesce(quantity, 0) AS quantity,
    if(NOT isnan(unit_price), unit_price, 0) AS unit_price,
    coalesce(quantity, 0) <= 0 AS has_invalid_quantity,
    batch_id
FROM order_items
