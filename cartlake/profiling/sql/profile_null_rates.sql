-- The columns that hold nulls after cleaning.
SELECT
    table_name,
    column_name,
    round_even(1000 * (count(*) - count(value)) / count(*), 0) / 10 AS null_pct,
    null_pct > 5 AS above_threshold
FROM silver_cells
GROUP BY table_name, column_name
HAVING count(value) < count(*)
