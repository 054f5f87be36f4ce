-- Predicted against actual churn per model version and segment.
SELECT
    model_version,
    segment,
    count(*) AS prediction_count,
    avg(predicted_value) AS predicted_rate,
    avg(actual_value) AS actual_rate,
    avg(predicted_value) FILTER (actual_value = 0) AS false_positive_rate
FROM usable_predictions
LEFT JOIN silver_customers USING (customer_id)
GROUP BY model_version, segment
