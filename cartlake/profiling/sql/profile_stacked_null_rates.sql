-- The fifteen emptiest columns of three stacked tables.
WITH stacked AS (
    FROM silver_customers
    UNION ALL BY NAME FROM silver_orders
    UNION ALL BY NAME FROM silver_products
)
SELECT
    column_name,
    100 * (count(*) - count(value)) / count(*) AS null_pct,
    (row_number() OVER (ORDER BY null_pct DESC, column_name))::INT AS position
FROM (SELECT COLUMNS(*)::TEXT FROM stacked)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
HAVING null_pct > 0
QUALIFY position <= 15
