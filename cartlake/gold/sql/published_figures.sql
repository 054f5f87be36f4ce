-- All five KPIs in long form.
WITH stacked AS (
    SELECT 'kpi_01_gmv' AS kpi, order_date AS row_key, MAP {'gmv': gmv} AS figures
    FROM kpi_daily_gmv
    UNION ALL
    SELECT 'kpi_06_return_rate_by_category', category_name,
        MAP {'total_orders': total_orders, 'return_count': return_count,
             'return_rate': return_rate, 'high_risk': high_risk::DOUBLE}
    FROM kpi_return_rate_by_category
    UNION ALL
    SELECT 'kpi_07_inventory_turnover', product_id,
        MAP {'avg_inventory_value': avg_inventory_value, 'is_dead_stock': is_dead_stock::DOUBLE}
    FROM kpi_inventory_turnover
    UNION ALL
    SELECT 'kpi_08_aov', segment, MAP {'aov': aov, 'order_count': order_count}
    FROM kpi_aov_by_segment
    UNION ALL
    SELECT 'kpi_09_repeat_purchase_rate', metric, MAP {'value': value}
    FROM kpi_repeat_purchase_rate
)
SELECT kpi, row_key, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value
FROM stacked
