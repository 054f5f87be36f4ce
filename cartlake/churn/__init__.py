"""Churn models: data preparation, training, tuning, explainability and scoring."""
