-- Frequencies of statuses, segments and return reasons.
WITH labels (column_name, value) AS (
    SELECT 'status', status FROM silver_orders
    UNION ALL SELECT 'segment', segment FROM silver_customers
    UNION ALL SELECT 'reason', reason FROM silver_returns
)
SELECT
    column_name,
    value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM labels
WHERE value IS NOT NULL
GROUP BY column_name, value
