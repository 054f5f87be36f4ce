-- Each feature row's window.
SELECT
    customer_id,
    feature_date,
    window_name,
    min(feature_date) OVER (PARTITION BY window_name) AS window_start,
    max(feature_date) OVER (PARTITION BY window_name) AS window_end
FROM windowed_features
