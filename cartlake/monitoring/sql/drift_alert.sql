-- The drifted features and the decision on retraining.
SELECT
    coalesce(list(feature ORDER BY psi DESC, feature), []) AS drifted_features,
    count(*)::INT AS drifted_count,
    count(*) / 12 AS drift_share,
    count(*) >= 4 AS should_retrain
FROM drift_psi
WHERE psi > 0.2
