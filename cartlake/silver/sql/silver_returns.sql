-- Returns with numeric refunds.
SELECT
    return_id,
    order_id,
    customer_id,
    return_date,
    try_cast(regexp_extract(
        replace(refund_amount, 'Rs.', ''),
        '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1
    ) AS DOUBLE) AS refund_amount,
    reason,
    order_id IS NULL AS has_missing_order_id,
    batch_id
FROM order_returns
