-- Metrics per model version and date.
SELECT * FROM prediction_quality WHERE model_version IS NOT NULL
