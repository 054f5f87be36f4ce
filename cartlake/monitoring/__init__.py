"""Feature drift and prediction quality monitoring."""
