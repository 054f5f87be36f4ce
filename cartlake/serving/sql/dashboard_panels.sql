-- The points of the four dashboard charts.
SELECT
    'gmv_trend' AS panel, row_number() OVER (ORDER BY month) AS position,
    month AS label, gmv AS value, NULL::DOUBLE AS threshold
FROM dashboard_executive
UNION ALL
SELECT 'ltv_tiers', row_number() OVER (ORDER BY ltv_tier), ltv_tier, cnt, NULL
FROM ltv_tier_summary
UNION ALL
SELECT 'top_stock', position, category_name, avg_stock, NULL
FROM top_stock_categories
UNION ALL
SELECT
    'return_rates', row_number() OVER (ORDER BY return_pct DESC NULLS LAST, category_name),
    category_name, return_pct, threshold
FROM ranked_return_rates
