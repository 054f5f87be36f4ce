"""Parquet table layouts with idempotent writes for safe reruns and retries."""
