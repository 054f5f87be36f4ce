"""Data profiling and exploratory data analysis."""
