-- The metric store after one monitoring run.
WITH overall AS (
    SELECT accuracy, f1, auc_roc, prediction_count::DOUBLE AS prediction_count
    FROM prediction_quality WHERE model_version IS NULL
),
metrics AS (
    SELECT metric_name, metric_value, NULL AS feature_drift_score, 'current' AS window_name
    FROM overall UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'drift_' || feature, NULL, psi, 'reference' FROM drift_psi
)
SELECT
    metric_name, 'xgb_v1' AS model_version, DATE '2025-01-02' AS evaluation_date, metric_value,
    feature_drift_score, window_start AS data_window_start, window_end AS data_window_end
FROM metrics
LEFT JOIN (SELECT DISTINCT window_name, window_start, window_end FROM drift_windows)
    USING (window_name)
