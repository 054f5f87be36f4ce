-- Summary statistics of each feature and the label in the last snapshot.
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (customer_id, feature_date))::DOUBLE FROM latest_features
)
SELECT
    feature,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
