-- The metric store after a monitoring run that scores drift by distances, and its alert.
WITH metrics AS (
    SELECT * FROM stored_metrics WHERE NOT starts_with(metric_name, 'drift_')
    UNION ALL BY NAME
    SELECT
        'drift_' || feature AS metric_name,
        coalesce(js_distance, wasserstein_scaled) AS feature_drift_score,
        if(js_distance IS NULL, 'wasserstein_scaled', 'js_distance') AS drift_method,
        (SELECT min(window_start) FROM drift_windows WHERE window_name = 'reference')
            AS data_window_start,
        (SELECT max(window_end) FROM drift_windows WHERE window_name = 'reference')
            AS data_window_end
    FROM drift_distances
)
SELECT
    metric_name, 'xgb_v1' AS model_version, DATE '2025-01-02' AS evaluation_date, metric_value,
    feature_drift_score, drift_method, data_window_start, data_window_end,
    feature_drift_score > 0.2 AS is_drifted,
    count(*) FILTER (feature_drift_score > 0.2) OVER () >= 4 AS should_retrain
FROM metrics
