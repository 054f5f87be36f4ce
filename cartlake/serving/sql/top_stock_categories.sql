-- The ten categories with the highest average stock.
SELECT *, (row_number() OVER (ORDER BY avg_stock DESC, category_name))::INT AS position
FROM dashboard_inventory_health
QUALIFY position <= 10
