"""Hierarchy rollups, market basket analysis, approximate aggregates and ML models on the sales data."""
