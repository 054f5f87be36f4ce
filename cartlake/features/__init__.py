"""Point-in-time customer features and the feature store."""
