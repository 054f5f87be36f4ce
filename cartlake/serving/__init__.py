"""SQL views and dashboard panels over the silver and gold layers."""
