"""Structured Streaming versions of the ingest, cleaning and aggregation jobs."""
