-- The feature history, divided 70 to 30 in order of date and customer.
SELECT
    *,
    if(row_number() OVER (ORDER BY feature_date, customer_id) <= 7 * count(*) OVER () // 10,
       'reference', 'current') AS window_name
FROM feature_history
