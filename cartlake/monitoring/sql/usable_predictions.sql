-- The logged predictions that have a label, a prediction and a score.
SELECT * FROM prediction_log
WHERE actual_value IN (0, 1) AND predicted_value IN (0, 1) AND NOT isnan(confidence_score)
