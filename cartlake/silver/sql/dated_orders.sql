-- Cleaned orders with their date, where it is a real one, and their amount as an exact decimal.
SELECT
    *,
    try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
    total_amount::DECIMAL(28, 8) AS amount
FROM silver_orders
