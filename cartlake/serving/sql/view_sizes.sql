-- The number of rows of each SQL view.
SELECT 'silver_customers' AS view_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver_order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'silver_returns', count(*) FROM silver_returns
UNION ALL SELECT 'silver_clickstream', count(*) FROM silver_clickstream
UNION ALL SELECT 'kpi_gmv', count(*) FROM kpi_daily_gmv
UNION ALL SELECT 'kpi_return_rate_by_cat', count(*) FROM kpi_return_rate_by_category
UNION ALL SELECT 'kpi_inventory_turnover', count(*) FROM kpi_inventory_turnover
UNION ALL SELECT 'kpi_aov', count(*) FROM kpi_aov_by_segment
UNION ALL SELECT 'kpi_repeat_purchase_rate', count(*) FROM kpi_repeat_purchase_rate
UNION ALL SELECT 'dashboard_executive', count(*) FROM dashboard_executive
UNION ALL SELECT 'dashboard_customer_ltv', count(*) FROM dashboard_customer_ltv
UNION ALL SELECT 'dashboard_inventory_health', count(*) FROM dashboard_inventory_health
