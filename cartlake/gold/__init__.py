"""The gold layer: business KPIs."""
