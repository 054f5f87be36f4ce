-- Every raw row's key, and whether cleaning keeps the row.
SELECT
    *,
    lake_name != 'customers'
        OR row_number() OVER (PARTITION BY table_name, row_key ORDER BY batch_id) = 1 AS kept
FROM delivered_keys
