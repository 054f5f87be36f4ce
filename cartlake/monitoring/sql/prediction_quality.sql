-- Metrics per version and date, and with null keys for the whole log. AUC comes from mid-ranks.
WITH scopes AS (
    SELECT * FROM usable_predictions
    UNION ALL
    SELECT * REPLACE (NULL AS model_version, NULL AS prediction_date) FROM usable_predictions
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scopes
    WINDOW by_score AS (PARTITION BY model_version, prediction_date ORDER BY confidence_score)
),
counts AS (
    SELECT
        model_version,
        prediction_date,
        count(*) AS n,
        count(*) FILTER (actual_value = predicted_value) AS correct,
        sum(actual_value * predicted_value) AS hits,
        sum(predicted_value) AS flagged,
        sum(actual_value) AS churners,
        sum(actual_value * mid_rank) - churners * (churners + 1) / 2 AS wins
    FROM ranked
    GROUP BY model_version, prediction_date
)
SELECT
    model_version,
    prediction_date,
    n AS prediction_count,
    round_even(10000 * correct / n, 0) / 10000 AS accuracy,
    if(hits > 0, round_even(10000 * hits / flagged, 0) / 10000, 0) AS "precision",
    if(hits > 0, round_even(10000 * hits / churners, 0) / 10000, 0) AS recall,
    if(hits > 0, round_even(20000 * hits / (flagged + churners), 0) / 10000, 0) AS f1,
    round_even(10000 * wins / nullif(churners * (n - churners), 0), 0) / 10000 AS auc_roc
FROM counts
