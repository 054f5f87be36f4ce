-- For each column that refers to another table, its nulls and the values without a parent row.
WITH parents (column_name, parent_table, ids) AS (
    SELECT 'customer_id', 'shop_customers', list(customer_id) FROM shop_customers
    UNION ALL SELECT 'order_id', 'shop_orders', list(order_id) FROM shop_orders
    UNION ALL SELECT 'product_id', 'products', list(product_id) FROM products
    UNION ALL SELECT 'promo_id', 'promotions', list(promo_id) FROM promotions
),
children (table_name, column_name, refs) AS (
    SELECT 'shop_orders', 'customer_id', list(customer_id) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'promo_id', list(promo_id) FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', list(order_id) FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', list(product_id) FROM order_items
    UNION ALL SELECT 'inventory', 'product_id', list(product_id) FROM inventory
    UNION ALL SELECT 'order_returns', 'order_id', list(order_id) FROM order_returns
    UNION ALL SELECT 'order_returns', 'customer_id', list(customer_id) FROM order_returns
    UNION ALL SELECT 'clickstream_events', 'customer_id', list(customer_id) FROM clickstream_events
    UNION ALL SELECT 'clickstream_events', 'product_id', list(product_id) FROM clickstream_events
),
checked AS (
    SELECT
        table_name,
        column_name,
        parent_table,
        coalesce(refs, []) AS all_refs,
        [x FOR x IN all_refs IF NOT list_contains(coalesce(ids, []), x)] AS orphans
    FROM children JOIN parents USING (column_name)
)
SELECT
    table_name,
    column_name,
    parent_table,
    len(all_refs) AS total_rows,
    len([x FOR x IN all_refs IF x IS NULL]) AS null_rows,
    len(orphans) AS orphan_rows,
    len(list_distinct(orphans)) AS orphan_keys
FROM checked
