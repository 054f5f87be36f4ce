"""Silver layer: cleaned, typed tables validated by data quality gates."""
