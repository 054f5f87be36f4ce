-- The last snapshot of the feature store.
SELECT * FROM feature_history WHERE feature_date = '2024-12-01'
