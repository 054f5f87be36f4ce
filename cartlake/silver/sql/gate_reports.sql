-- The gate's verdict on every whole table.
WITH counts AS (
    SELECT
        lake_name,
        if(lake_name = 'clickstream_events', 'event', rtrim(lake_name, 's')) || '_id' AS key_column,
        count(*) AS bronze_count,
        count(*) FILTER (kept) AS silver_count,
        count(*) FILTER (kept AND row_key IS NULL) AS pk_nulls
    FROM surviving_keys
    GROUP BY lake_name
)
SELECT
    lake_name AS table_name,
    bronze_count,
    silver_count,
    round_even(10000 * silver_count / bronze_count, 0) / 10000 AS row_ratio,
    pk_nulls,
    pk_nulls = 0 AND 5 * silver_count >= 4 * bronze_count AS passed,
    if(pk_nulls > 0, [printf('CRITICAL: %s has %d nulls', key_column, pk_nulls)], [])
        || if(5 * silver_count < 4 * bronze_count,
              [printf('CRITICAL: row count %d is only %.1f%% of bronze %d',
                      silver_count, 100 * silver_count / bronze_count, bronze_count)],
              []) AS issues
FROM counts
