-- The raw rows with each known problem.
WITH shared AS (
    SELECT email FROM shop_customers GROUP BY email HAVING count(DISTINCT customer_id) > 1
),
checks (issue, table_name, affected) AS (
    SELECT 'shared_email', 'shop_customers', email IN (FROM shared) FROM shop_customers
    UNION ALL SELECT 'null_city', 'shop_customers', city IS NULL FROM shop_customers
    UNION ALL SELECT 'non_iso_signup_date', 'shop_customers',
        NOT regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') FROM shop_customers
    UNION ALL SELECT 'noncanonical_status', 'shop_orders',
        coalesce(status, '') NOT IN ('PLACED', 'SHIPPED', 'CANCELLED') FROM shop_orders
    UNION ALL SELECT 'null_ship_date', 'shop_orders', ship_date IS NULL FROM shop_orders
    UNION ALL SELECT 'html_description', 'products',
        regexp_matches(description, '<[^>]+>') FROM products
    UNION ALL SELECT 'padded_name', 'products',
        regexp_matches(product_name, '^[\s\pZ\v\x85]|[\s\pZ\v\x85]$') FROM products
    UNION ALL SELECT 'negative_stock', 'inventory', stock_qty < 0 FROM inventory
    UNION ALL SELECT 'prefixed_refund', 'order_returns',
        contains(refund_amount, 'Rs.') FROM order_returns
    UNION ALL SELECT 'misspelt_event', 'clickstream_events',
        event_type IN ('veiw', 'clck') FROM clickstream_events
)
SELECT issue, table_name, count(*) FILTER (affected) AS affected_rows, count(*) AS total_rows
FROM checks
GROUP BY issue, table_name
