-- The four cells of each model version.
WITH cells AS (
    SELECT model_version, unnest([0, 0, 1, 1]) AS actual_value, unnest([0, 1, 0, 1]) predicted_value
    FROM (SELECT DISTINCT model_version FROM usable_predictions)
)
SELECT model_version, actual_value, predicted_value, count(confidence_score) AS prediction_count
FROM cells
LEFT JOIN usable_predictions USING (model_version, actual_value, predicted_value)
GROUP BY ALL
