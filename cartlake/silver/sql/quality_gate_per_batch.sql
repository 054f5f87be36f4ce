-- The gate's verdict on every delivered batch.
SELECT
    table_name,
    batch_id,
    count(*) AS bronze_count,
    count(*) FILTER (kept) AS silver_count,
    round_even(10000 * silver_count / bronze_count, 0) / 10000 AS row_ratio,
    count(*) FILTER (kept AND row_key IS NULL) AS pk_nulls,
    pk_nulls = 0 AND 5 * silver_count >= 4 * bronze_count AS passed
FROM surviving_keys
GROUP BY table_name, batch_id
