-- The rows beyond the first for each key.
SELECT table_name, column_name AS key_column, count(*) - count(DISTINCT [value]) AS duplicate_rows
FROM silver_cells
WHERE table_name != 'inventory' AND column_name = rtrim(table_name, 's') || '_id'
GROUP BY table_name, column_name
