-- Row and column counts of six silver tables.
SELECT 'customers' AS table_name, count(*) AS row_count, 7 AS column_count FROM silver_customers
UNION ALL SELECT 'orders', count(*), 9 FROM silver_orders
UNION ALL SELECT 'products', count(*), 7 FROM silver_products
UNION ALL SELECT 'inventory', count(*), 7 FROM silver_inventory
UNION ALL SELECT 'returns', count(*), 8 FROM silver_returns
UNION ALL SELECT 'clickstream', count(*), 9 FROM silver_clickstream
