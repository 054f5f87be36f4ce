-- The key and batch of every raw row.
SELECT 'shop_customers' AS table_name, 'customers' AS lake_name, customer_id AS row_key, batch_id
FROM shop_customers
UNION ALL SELECT 'shop_orders', 'orders', order_id, batch_id FROM shop_orders
UNION ALL SELECT 'order_items', 'order_items', order_item_id, batch_id FROM order_items
UNION ALL SELECT 'products', 'products', product_id, batch_id FROM products
UNION ALL SELECT 'inventory', 'inventory', inventory_id, batch_id FROM inventory
UNION ALL SELECT 'order_returns', 'returns', return_id, batch_id FROM order_returns
UNION ALL SELECT 'clickstream_events', 'clickstream_events', event_id, batch_id
FROM clickstream_events
