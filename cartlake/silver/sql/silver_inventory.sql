-- Stock records with write-offs flagged and clipped to zero.
SELECT
    inventory_id,
    product_id,
    regexp_replace(warehouse_id, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS warehouse_id,
    if(stock_qty > 0, stock_qty, 0) AS stock_qty,
    last_updated,
    coalesce(stock_qty < 0, false) AS is_writeoff,
    batch_id
FROM inventory
