-- Type, null percentage and distinct values of each column of three tables.
SELECT
    table_name,
    column_name,
    CASE
        WHEN column_name = 'signup_date' THEN 'date'
        WHEN column_name IN ('total_amount', 'price') THEN 'double'
        WHEN column_name = 'has_missing_ship_date' THEN 'boolean'
        WHEN column_name = 'category_id' THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    round_even(1000 * (count(*) - count(value)) / count(*), 0) / 10 AS null_pct,
    count(DISTINCT value) AS distinct_count
FROM silver_cells
WHERE table_name != 'inventory'
GROUP BY table_name, column_name
