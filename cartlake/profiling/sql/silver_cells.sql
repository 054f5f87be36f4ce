-- Every cell of four silver tables, as text.
SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM silver_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'orders', * FROM (SELECT COLUMNS(*)::TEXT FROM silver_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products', * FROM (SELECT COLUMNS(*)::TEXT FROM silver_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'inventory', * FROM (SELECT COLUMNS(*)::TEXT FROM silver_inventory)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
