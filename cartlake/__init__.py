"""Cartlake: an e-commerce lakehouse on PySpark, from raw feeds to a monitored churn model."""

__version__ = "0.1.0"
